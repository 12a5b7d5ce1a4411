"""DuckDB reference queries for the expected output of the support entry point, used in tests."""

from unstick.plans.replays_sql import (
    BUREAU_ALL_CASES,
    BUREAU_BY_KEY,
    CONTRACTS_BY_KEY,
    CONTRACTS_OF_ALL_CASES,
    HAS_QUEUE,
    MESSAGES_BY_KEY,
)
from unstick.plans.sweeps_sql import BACKLOG_GATES
from unstick.sources.tables_sql import COMMANDS, WORKLIST

_CAP_ROW_COUNT = "(SELECT count(valor40) FROM worklist)"

DISPATCH_COMMANDS = f"""
WITH messages AS (
    {MESSAGES_BY_KEY}
    UNION ALL
    SELECT command_id, tipo, sistema_pedido, valor1
    FROM {COMMANDS} JOIN {WORKLIST} ON comentario = chamado WHERE opcao = 0 AND {HAS_QUEUE}
), contracts AS (
    {CONTRACTS_BY_KEY}
    UNION ALL
    SELECT command_id, route, origin, contract_id
    FROM {COMMANDS} JOIN ({CONTRACTS_OF_ALL_CASES}) ON case_tag = chamado WHERE opcao = 1
), bureau AS (
    SELECT command_id, branch, third_party_number, org_id, request_id FROM ({BUREAU_BY_KEY})
    UNION ALL
    SELECT command_id, branch, third_party_number, org_id, request_id
    FROM {COMMANDS} JOIN ({BUREAU_ALL_CASES}) ON case_tag = chamado WHERE opcao = 2
)
SELECT command_id, 'messages' AS outbox, route, origin, entity_id,
       NULL::VARCHAR AS third_party_number, NULL::BIGINT AS org_id, NULL::BIGINT AS request_id
FROM messages
UNION ALL
SELECT command_id, 'contracts', route, origin, contract_id, NULL, NULL, NULL FROM contracts
UNION ALL
SELECT command_id, 'bureau', branch, NULL, NULL, third_party_number, org_id, request_id FROM bureau
"""

REJECTED_COMMANDS = f"""
SELECT command_id, if(chamado IS NULL, 'messages_by_key', 'messages_by_case') AS job,
       'CASE_NOT_FOUND' AS error_code, 'no queue for entity type ' || coalesce(tipo, 'null') AS detail
FROM {COMMANDS}
WHERE opcao = 0 AND ({HAS_QUEUE}) IS NOT TRUE
  AND (chamado IS NULL OR chamado IN (SELECT comentario FROM {WORKLIST}))
UNION ALL
SELECT command_id, 'contracts_by_key', 'CASE_NOT_FOUND',
       'no single-key contract handler for origin ' || coalesce(origem, 'null')
FROM {COMMANDS} WHERE opcao = 1 AND chamado IS NULL AND origem IS DISTINCT FROM 'NGAT'
"""

REJECTED_CALLS = f"""
{REJECTED_COMMANDS}
UNION ALL
SELECT NULL, unnest(['sweep_customer_cnpj', 'sweep_customer_cpf', 'sweep_establishment']),
       if({_CAP_ROW_COUNT} = 0, 'NO_DATA_FOUND', 'TOO_MANY_ROWS'),
       {_CAP_ROW_COUNT} || ' worklist rows hold a sweep cap, not one'
WHERE {_CAP_ROW_COUNT} <> 1
"""


def build_log_message_sql(branch_col: str) -> str:
    return f"""concat(
        CASE {branch_col} WHEN 'customer_cpf' THEN 'R_CURSOR_C_CPF'
                      WHEN 'customer_cnpj' THEN 'R_CURSOR_C_CNPJ'
                      ELSE 'R_CURSOR_ESTAB' END,
        '.REQUEST: ', request_id
    )"""


RUN_LOG = f"""
SELECT command_id, if(chamado IS NULL, 'bureau_by_key', 'bureau_by_case') AS job, 'request' AS kind,
       {build_log_message_sql("route")} AS message
FROM ({DISPATCH_COMMANDS}) JOIN {COMMANDS} USING (command_id) WHERE outbox = 'bureau'
UNION ALL
SELECT NULL, 'sweep_' || branch, 'gate', '0' FROM ({BACKLOG_GATES}) WHERE backlog_count = 0 AND {_CAP_ROW_COUNT} = 1
"""
