"""DuckDB subqueries over views named after the input tables, with empty strings converted to null.

Each `*_sql.py` module is a SQL reference implementation of its sibling module. The queries are written
for clarity, not scale, and deliberately share no code with the Spark jobs. Only the tests run them.
"""


def _build_empty_as_null_sql(table: str, *text_columns: str) -> str:
    replacements = ", ".join(
        f"nullif({column}, '') AS {column}" for column in text_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


_STATUS_COLUMNS = ("status_higienizacao", "status_receita_federal")
_REGISTRATION_TEXT_COLUMNS = ("cnpj", "status_processamento", "sistema_origem")

TRACKING = _build_empty_as_null_sql(
    "request_tracking",
    "third_party_number",
    "third_party_type",
    "subsystem_source",
    *_STATUS_COLUMNS,
)
CUSTOMERS = _build_empty_as_null_sql("staged_customers", *_REGISTRATION_TEXT_COLUMNS)
ESTABLISHMENTS = _build_empty_as_null_sql(
    "staged_establishments", *_REGISTRATION_TEXT_COLUMNS
)
WORKLIST = _build_empty_as_null_sql("worklist", "sistema_pedido", "comentario")
COMMANDS = _build_empty_as_null_sql("support_commands", "origem", "tipo", "chamado")
ANSWERS = _build_empty_as_null_sql("bureau_answers", *_STATUS_COLUMNS, "remark")
FEED = _build_empty_as_null_sql(
    "customer_feed", "change_type", *_REGISTRATION_TEXT_COLUMNS
)

IS_PENDING = "status_processamento = 'SOLICITADA HIGIENIZACAO'"
IS_UNANSWERED = "(coalesce(status_higienizacao, status_receita_federal) IS NULL)"
IS_RESENDABLE = f"(third_party_type IN ('CPF', 'CNPJ') AND subsystem_source <> 'REPOM' AND {IS_UNANSWERED})"

REGISTRATIONS = f"""(
    SELECT cliente_id AS entity_id, * EXCLUDE (cliente_id), 'CLIENTE' AS entity_type FROM {CUSTOMERS}
    UNION ALL
    SELECT *, 'ESTABELECIMENTO' FROM {ESTABLISHMENTS}
)"""

PENDING_REGISTRATIONS = f"(SELECT * FROM {REGISTRATIONS} WHERE {IS_PENDING})"

LATEST_TRACKING_ROWS = f"""(
    SELECT * FROM {TRACKING} t
    WHERE request_date = (
        SELECT max(request_date) FROM {TRACKING} o WHERE o.third_party_number = t.third_party_number
    )
)"""

VALID_CHANGES = f"""(
    SELECT DISTINCT * FROM {FEED}
    WHERE change_type IN ('U', 'D') AND cliente_id IS NOT NULL AND last_update_date IS NOT NULL
)"""

CURRENT_CHANGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY cliente_id, sistema_origem, org_id ORDER BY last_update_date DESC, change_id DESC
    ) = 1
)"""
