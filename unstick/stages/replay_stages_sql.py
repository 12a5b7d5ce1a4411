"""DuckDB reference queries for the replay stages, used by the tests."""

from unstick.plans.dispatch_sql import DISPATCH_COMMANDS, build_log_message_sql
from unstick.plans.replays_sql import (
    CONTRACT_HANDLERS,
    HAS_QUEUE,
    PAYLOAD_COLUMNS,
    REPLAYABLE_REGISTRATIONS,
)
from unstick.sources.tables_sql import (
    COMMANDS,
    PENDING_REGISTRATIONS,
    REGISTRATIONS,
    WORKLIST,
)
from unstick.stages.input_stages_sql import PROJECT_KEYS

_COMMAND_MATCHES_KEY = "opcao = 2 AND chamado IS NULL AND correlation = entity_id AND origem = sistema_origem"

CLASSIFY_COMMAND = f"""
SELECT *, ['messages', 'contracts', 'bureau'][opcao + 1] AS job, if(chamado IS NULL, 'by_key', 'by_case') AS mode
FROM {COMMANDS} WHERE opcao IN (0, 1, 2)
"""

ROUTE_ENTITY_TYPE = f"SELECT command_id, tipo, if({HAS_QUEUE}, tipo, NULL) AS route FROM {COMMANDS} WHERE opcao = 0"

ROUTE_ORIGIN = (
    f"SELECT * FROM ({PROJECT_KEYS}) LEFT JOIN {CONTRACT_HANDLERS} USING (origin)"
)

ROUTE_ORIGIN_STRICT = f"""
SELECT command_id, origem AS origin, if(origem = 'NGAT', 'NGAT', NULL) AS route
FROM {COMMANDS} WHERE opcao = 1 AND chamado IS NULL
"""

SEMI_JOIN_CASE = f"""
SELECT * FROM {REGISTRATIONS} WHERE entity_id IN (SELECT valor1 FROM {WORKLIST} WHERE comentario = 'CASE-1')
"""

FILTER_KEY = f"SELECT * FROM {REGISTRATIONS} WHERE EXISTS (SELECT 1 FROM {COMMANDS} WHERE {_COMMAND_MATCHES_KEY})"

JOIN_KEYS = f"""
SELECT entity_type, entity_id, sistema_origem, cnpj, count(*) AS pending_rows, command_id
FROM {PENDING_REGISTRATIONS} JOIN {COMMANDS} ON {_COMMAND_MATCHES_KEY} GROUP BY ALL
"""

UNION_BRANCHES = f"""
SELECT branch, third_party_number, org_id, max(request_id) AS request_id FROM {REPLAYABLE_REGISTRATIONS}
WHERE entity_id IN (SELECT valor1 FROM {WORKLIST} WHERE comentario IS NOT NULL) GROUP BY ALL
"""

MAX_REQUEST_CPF = (
    f"SELECT * EXCLUDE (branch) FROM ({UNION_BRANCHES}) WHERE branch = 'customer_cpf'"
)

MAX_REQUEST_CNPJ = (
    f"SELECT * EXCLUDE (branch) FROM ({UNION_BRANCHES}) WHERE branch = 'customer_cnpj'"
)

MAX_REQUEST_ESTABLISHMENT = (
    f"SELECT * EXCLUDE (branch) FROM ({UNION_BRANCHES}) WHERE branch = 'establishment'"
)

BUREAU_PAYLOAD = f"SELECT {PAYLOAD_COLUMNS} FROM ({UNION_BRANCHES})"

BIRTH_DATE = f"SELECT branch, third_party_number, org_id, request_id, person_birth_date FROM ({BUREAU_PAYLOAD})"

CONCAT_LABEL = (
    f"SELECT *, {build_log_message_sql('branch')} AS message FROM ({UNION_BRANCHES})"
)


def _build_outbox_sql(name: str, columns: str) -> str:
    return f"""
    SELECT command_id, chamado AS case_tag, {columns}
    FROM (SELECT *, route AS branch FROM ({DISPATCH_COMMANDS})) JOIN {COMMANDS} USING (command_id)
    WHERE outbox = '{name}'
    """


SINK_MESSAGES = _build_outbox_sql("messages", "route, origin, entity_id")

SINK_CONTRACTS = _build_outbox_sql(
    "contracts", "route, origin, entity_id AS contract_id"
)

SINK_BUREAU_REQUESTS = _build_outbox_sql("bureau", f"{PAYLOAD_COLUMNS}, entity_id")
