"""DuckDB reference queries for the input stages, used by the tests."""

from unstick.plans.sweeps_sql import TODAY, is_due
from unstick.sources.tables_sql import (
    CUSTOMERS,
    ESTABLISHMENTS,
    IS_UNANSWERED,
    PENDING_REGISTRATIONS,
    REGISTRATIONS,
    TRACKING,
    WORKLIST,
)

SCAN_WORKLIST = f"SELECT * FROM {WORKLIST}"

SCAN_CUSTOMERS = f"SELECT * FROM {CUSTOMERS}"

SCAN_ESTABLISHMENTS = f"SELECT * FROM {ESTABLISHMENTS}"

SCAN_TRACKING = f"SELECT * FROM {TRACKING}"

_TEXT_COLUMNS = {
    "worklist": "sistema_pedido comentario",
    "staged_customers": "cnpj status_processamento sistema_origem",
    "staged_establishments": "cnpj status_processamento sistema_origem",
    "request_tracking": "third_party_number third_party_type subsystem_source status_higienizacao"
    " status_receita_federal",
}

EMPTY_AS_NULL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_values,"
    f" count(*) FILTER (length({column}) = 0) AS empty_values FROM {table}"
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
)

COERCE_NUMBER = f"SELECT valor1, sistema_pedido, comentario, NULL::VARCHAR AS unreadable_id FROM {WORKLIST}"

PROJECT_KEYS = f"""
SELECT comentario AS case_tag, sistema_pedido AS origin, valor1 AS entity_id
FROM {WORKLIST} WHERE comentario IS NOT NULL
"""

FILTER_CASE = f"SELECT * FROM {WORKLIST} WHERE comentario = 'CASE-1'"

FILTER_PENDING = f"SELECT * FROM {PENDING_REGISTRATIONS}"

FILTER_DOC_TYPE = f"""
SELECT * FROM {REGISTRATIONS}
JOIN (
    VALUES ('CLIENTE', 1, 'customer_cpf'), ('CLIENTE', 2, 'customer_cnpj'), ('ESTABELECIMENTO', 2, 'establishment')
) AS branches (entity_type, tipo_inscr, branch) USING (entity_type, tipo_inscr)
"""

EXCLUDE_SOURCE = f"SELECT * FROM {REGISTRATIONS} WHERE sistema_origem <> 'REPOM'"

FILTER_RETRY_DUE = f"SELECT * FROM {REGISTRATIONS} WHERE {is_due()}"

FILTER_UNANSWERED = f"SELECT * FROM {TRACKING} WHERE {IS_UNANSWERED}"

FILTER_LOOKBACK = f"SELECT * FROM {TRACKING} WHERE request_date::DATE >= {TODAY} - 7"

RUN_CLOCK = f"SELECT *, {TODAY} + INTERVAL 12 HOURS AS run_clock FROM {TRACKING} WHERE request_date > run_clock"

DAYS_AGO = f"""
SELECT ({TODAY} - request_date::DATE)::INT AS days_ago, request_date::DATE >= {TODAY} - 7 AS in_lookback,
       count(*) AS unanswered
FROM ({FILTER_UNANSWERED}) GROUP BY ALL
"""

TRUNC_DAY = f"""
SELECT entity_type, program_update_date::DATE AS stamp_day, {is_due()} AS due, count(*) AS pending_rows
FROM {PENDING_REGISTRATIONS} GROUP BY ALL
"""
