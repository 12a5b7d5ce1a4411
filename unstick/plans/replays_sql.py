"""DuckDB reference queries that give the expected output of the replay jobs in tests."""

from unstick.sources.tables_sql import COMMANDS, PENDING_REGISTRATIONS, WORKLIST

HAS_QUEUE = "tipo IN ('CLIENTE', 'ESTABELECIMENTO', 'CONTRATO')"

CONTRACT_HANDLERS = """(
    SELECT * FROM (
        VALUES ('TEP', 'TEP'), ('TICKETSHOP', 'TEP'), ('SIMULADOR', 'CN'), ('SALESFORCE', 'CN'), ('NGAT', 'NGAT')
    ) AS handlers (origin, route)
)"""

REPLAYABLE_REGISTRATIONS = f"""(
    SELECT entity_id, sistema_origem, cnpj AS third_party_number, org_id, request_id,
           CASE WHEN entity_type = 'ESTABELECIMENTO' THEN 'establishment'
                WHEN tipo_inscr = 1 THEN 'customer_cpf'
                WHEN tipo_inscr = 2 THEN 'customer_cnpj' END AS branch
    FROM {PENDING_REGISTRATIONS} WHERE branch IS NOT NULL
)"""

PAYLOAD_COLUMNS = """
    branch, 'ERP' AS system_source, 'STAGING-CUSTOMERS' AS subsystem_source, org_id, 'C' AS request_type,
    if(branch = 'customer_cpf', 'CPF', 'CNPJ') AS third_party_type, third_party_number,
    1::BIGINT AS third_party_id, if(branch = 'customer_cpf', DATE '1969-10-29', NULL) AS person_birth_date,
    request_id
"""

MESSAGES_BY_CASE = f"""
SELECT 'CLIENTE' AS route, sistema_pedido AS origin, valor1 AS entity_id
FROM {WORKLIST} WHERE comentario = 'CASE-1'
"""

MESSAGES_BY_KEY = f"""
SELECT command_id, tipo AS route, origem AS origin, correlation AS entity_id
FROM {COMMANDS} WHERE opcao = 0 AND chamado IS NULL AND {HAS_QUEUE}
"""

CONTRACTS_OF_ALL_CASES = f"""
SELECT comentario AS case_tag, route, origin, valor1 AS contract_id
FROM {WORKLIST} JOIN {CONTRACT_HANDLERS} ON origin = sistema_pedido WHERE comentario IS NOT NULL
"""

CONTRACTS_BY_CASE = f"SELECT * EXCLUDE (case_tag) FROM ({CONTRACTS_OF_ALL_CASES}) WHERE case_tag = 'CASE-1'"

CONTRACTS_BY_KEY_ALL_ROUTES = f"""
SELECT command_id, route, origin, correlation AS contract_id
FROM {COMMANDS} JOIN {CONTRACT_HANDLERS} ON origin = origem WHERE opcao = 1 AND chamado IS NULL
"""

CONTRACTS_BY_KEY = (
    f"SELECT * FROM ({CONTRACTS_BY_KEY_ALL_ROUTES}) WHERE origin = 'NGAT'"
)

BUREAU_ALL_CASES = f"""
SELECT comentario AS case_tag, branch, third_party_number, org_id, max(request_id) AS request_id
FROM {WORKLIST} JOIN {REPLAYABLE_REGISTRATIONS} ON entity_id = valor1
WHERE comentario IS NOT NULL GROUP BY ALL
"""

BUREAU_BY_CASE = (
    f"SELECT {PAYLOAD_COLUMNS} FROM ({BUREAU_ALL_CASES}) WHERE case_tag = 'CASE-1'"
)

BUREAU_BY_KEY = f"""
SELECT command_id, {PAYLOAD_COLUMNS}
FROM (
    SELECT command_id, branch, third_party_number, org_id, max(request_id) AS request_id
    FROM {COMMANDS} JOIN {REPLAYABLE_REGISTRATIONS} ON entity_id = correlation AND sistema_origem = origem
    WHERE opcao = 2 AND chamado IS NULL GROUP BY ALL
)
"""
