"""DuckDB reference queries that give the expected output of the ingestion jobs in tests."""

from unstick.sources.tables_sql import (
    CURRENT_CHANGES,
    CUSTOMERS,
    ESTABLISHMENTS,
    PENDING_REGISTRATIONS,
    TRACKING,
    WORKLIST,
)

LOAD_WORKLIST_UPLOADS = r"""
WITH lines AS (
    SELECT line_id, string_split(line_text, ';') AS fields,
           trim(fields[1], ' ') AS id_text, trim(fields[4], ' ') AS cap_text,
           CASE WHEN line_text IS NULL OR trim(line_text, ' ;') = '' THEN 'skipped'
                WHEN lower(line_text) = 'valor1;sistema_pedido;comentario;valor40'
                     AND strlen(line_text) = length(line_text) THEN 'skipped'
                WHEN len(fields) <> 4 THEN 'bad_fields'
                WHEN id_text <> '' AND NOT regexp_full_match(id_text, '[0-9]{1,18}') THEN 'bad_id'
                WHEN cap_text <> '' AND NOT regexp_full_match(cap_text, '-?[0-9]{1,28}(\.[0-9]{1,10})?')
                     THEN 'bad_cap'
                ELSE 'loaded' END AS outcome
    FROM worklist_uploads
)
SELECT line_id, outcome, try_cast(id_text AS BIGINT) AS valor1, nullif(fields[2], '') AS sistema_pedido,
       nullif(fields[3], '') AS comentario, try_cast(cap_text AS DECIMAL(38, 10)) AS valor40
FROM lines WHERE outcome = 'loaded'
UNION ALL
SELECT line_id, outcome, NULL, NULL, NULL, NULL FROM lines WHERE outcome <> 'loaded'
"""

_REGISTRATION_KEY_MATCHES = """s.cliente_id = c.cliente_id AND s.sistema_origem IS NOT DISTINCT FROM c.sistema_origem
    AND s.org_id IS NOT DISTINCT FROM c.org_id"""

UPSERT_CUSTOMER_FEED = f"""
WITH applied AS (
    SELECT * FROM {CURRENT_CHANGES} c
    WHERE NOT EXISTS (
        SELECT 1 FROM {CUSTOMERS} s WHERE {_REGISTRATION_KEY_MATCHES} AND s.last_update_date > c.last_update_date
    )
)
SELECT * FROM {CUSTOMERS} s WHERE NOT EXISTS (SELECT 1 FROM applied c WHERE {_REGISTRATION_KEY_MATCHES})
UNION ALL
SELECT * EXCLUDE (change_id, change_type),
       (SELECT max(program_update_date) FROM {CUSTOMERS} s WHERE {_REGISTRATION_KEY_MATCHES})
FROM applied c WHERE change_type = 'U'
"""

BUILD_RECOVERY_CASE = f"""
SELECT *, 'CASE-RECOVERY' AS comentario, NULL::DECIMAL(38, 10) AS valor40
FROM (
    SELECT entity_id AS valor1, sistema_origem AS sistema_pedido
    FROM {PENDING_REGISTRATIONS} WHERE entity_id IS NOT NULL AND sistema_origem <> 'REPOM'
    GROUP BY ALL
    HAVING count(*) = count(*) FILTER (
        last_update_date IS NULL OR last_update_date < DATE '2024-01-24'
        OR program_update_date < DATE '2024-01-30'
    )
    EXCEPT
    SELECT valor1, sistema_pedido FROM {WORKLIST} WHERE comentario IS NOT NULL
)
"""


def _build_checks_sql(
    table_name: str,
    table_sql: str,
    id_column: str,
    number_column: str,
    is_valid_type: str,
    date_column: str,
) -> str:
    failure_counts = {
        "null_id": f"count(*) - count({id_column})",
        "null_number": f"count(*) - count({number_column})",
        "bad_number": f"count(*) FILTER (length({number_column}) NOT IN (11, 14) OR regexp_matches({number_column}, '[^0-9]'))",
        "bad_type": f"count(*) - count(*) FILTER ({is_valid_type})",
        "null_date": f"count(*) - count({date_column})",
        "repeated_row": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_sql}))",
    }
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, '{check_name}' AS check_name, {count_sql} AS failing_rows,"
        f" count(*) AS total_rows FROM {table_sql}"
        for check_name, count_sql in failure_counts.items()
    )


_STAGED_COLUMNS = ("cnpj", "tipo_inscr IN (1, 2)", "last_update_date")
_TRACKING_COLUMNS = (
    "third_party_number",
    "third_party_type IN ('CPF', 'CNPJ')",
    "request_date",
)

VALIDATE_INPUTS = f"""
{_build_checks_sql("request_tracking", TRACKING, "request_id", *_TRACKING_COLUMNS)}
UNION ALL {_build_checks_sql("staged_customers", CUSTOMERS, "cliente_id", *_STAGED_COLUMNS)}
UNION ALL {_build_checks_sql("staged_establishments", ESTABLISHMENTS, "estabelecimento_id", *_STAGED_COLUMNS)}
"""
