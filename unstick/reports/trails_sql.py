"""DuckDB reference queries for the audit trail reports, used to compute expected results in tests."""

from unstick.plans.dispatch_sql import DISPATCH_COMMANDS
from unstick.sources.tables_sql import ANSWERS, IS_UNANSWERED

_FROM_MATCHING_ANSWERS = (
    f"FROM {ANSWERS} a WHERE a.request_id = d.request_id AND NOT {IS_UNANSWERED}"
)

FOLLOW_UP_REPLAYS = f"""
WITH followed AS (
    SELECT command_id, route AS branch, third_party_number, org_id, request_id,
           (SELECT min(answered_at) {_FROM_MATCHING_ANSWERS} AND answered_at >= submitted_at) AS answered_at,
           EXISTS (SELECT 1 {_FROM_MATCHING_ANSWERS} AND a.answered_at < submitted_at) AS was_answered, submitted_at
    FROM ({DISPATCH_COMMANDS}) d JOIN support_commands USING (command_id) WHERE outbox = 'bureau'
)
SELECT * EXCLUDE (was_answered, submitted_at),
       CASE WHEN request_id IS NULL OR submitted_at IS NULL THEN 'untraceable' WHEN was_answered THEN 'needless'
            WHEN answered_at IS NOT NULL THEN 'answered' ELSE 'unanswered' END AS outcome
FROM followed
"""

TAX_NUMBER_TIMELINE = """
WITH events (tax_number, happened_at, kind_order, source_id) AS (
    SELECT cnpj, last_update_date, 1, change_id FROM customer_feed
    UNION SELECT cnpj, program_update_date, 2, cliente_id FROM staged_customers
    UNION SELECT cnpj, program_update_date, 3, estabelecimento_id FROM staged_establishments
    UNION SELECT third_party_number, request_date, 4, request_id FROM request_tracking
    UNION SELECT third_party_number, answered_at, 5, answer_id
    FROM bureau_answers JOIN request_tracking USING (request_id)
), placed AS (
    SELECT *, row_number() OVER trail AS place, count(*) FILTER (kind_order = 5) OVER trail AS answers
    FROM events WHERE tax_number <> '' AND happened_at IS NOT NULL
    WINDOW trail AS (PARTITION BY tax_number ORDER BY happened_at, kind_order, source_id NULLS LAST)
)
SELECT tax_number, place, happened_at,
       ['change', 'customer_stamp', 'establishment_stamp', 'request', 'answer'][kind_order] AS kind, source_id,
       min(if(kind_order = 4, happened_at, NULL)) OVER (PARTITION BY tax_number, answers ORDER BY place) waiting_since
FROM placed
"""
