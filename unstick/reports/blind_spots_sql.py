"""DuckDB reference queries used to test the blind-spot reports."""

from unstick.plans.sweeps_sql import build_daily_sweeps_cte, is_due, open_requests
from unstick.sources.tables_sql import (
    ANSWERS,
    CUSTOMERS,
    IS_PENDING,
    IS_RESENDABLE,
    IS_UNANSWERED,
    LATEST_TRACKING_ROWS,
    PENDING_REGISTRATIONS,
    TRACKING,
)

CUSTOMER_SKIP_REASONS = f"""
SELECT cliente_id, cnpj, org_id, sistema_origem,
       CASE WHEN cliente_id IS NULL OR cnpj IS NULL THEN 'no_key'
            WHEN tipo_inscr IS NULL OR tipo_inscr NOT IN (1, 2) THEN 'bad_type'
            WHEN sistema_origem IS NULL OR sistema_origem = 'REPOM' THEN 'excluded_origin'
            WHEN last_update_date IS NULL OR last_update_date < DATE '2024-01-24' THEN 'stale'
            WHEN EXISTS (
                SELECT 1 FROM {CUSTOMERS} o
                WHERE o.{IS_PENDING} AND o.sistema_origem = s.sistema_origem AND o.cnpj = s.cnpj
                  AND o.cliente_id > s.cliente_id AND o.last_update_date IS NOT NULL
            ) THEN 'not_survivor'
            WHEN program_update_date < DATE '2024-01-30' THEN 'stranded'
            WHEN program_update_date >= DATE '2024-01-31' THEN 'sent_today'
            WHEN NOT EXISTS (
                SELECT 1 FROM {open_requests()}
                WHERE third_party_number = cnpj AND third_party_type = if(tipo_inscr = 1, 'CPF', 'CNPJ')
            ) THEN 'no_open_request'
            ELSE 'eligible' END AS reason
FROM {CUSTOMERS} s WHERE {IS_PENDING}
"""

STRANDED_REGISTRATIONS = f"""
WITH unanswered AS (
    SELECT third_party_number AS cnpj, request_date FROM {LATEST_TRACKING_ROWS}
    GROUP BY ALL HAVING bool_and({IS_UNANSWERED})
)
SELECT entity_type, entity_id, cnpj, max(program_update_date) AS last_stamp,
       (DATE '2024-01-31' - max(program_update_date)::DATE)::INT AS days_idle, request_date
FROM {PENDING_REGISTRATIONS} JOIN unanswered USING (cnpj)
WHERE entity_id IS NOT NULL AND program_update_date < DATE '2024-01-30'
GROUP BY entity_type, entity_id, cnpj, request_date
"""

MASKED_REQUESTS = f"""
WITH hidden AS (
    SELECT third_party_number, count(*) AS hidden_rows, max(request_date) AS hidden_date
    FROM {TRACKING} WHERE request_date >= DATE '2024-01-24' AND {IS_RESENDABLE} GROUP BY ALL
), newest AS (
    SELECT third_party_number, request_date AS newest_date,
           CASE WHEN NOT bool_and({IS_UNANSWERED}) THEN 'answered'
                WHEN bool_or(subsystem_source IS NULL OR subsystem_source = 'REPOM') THEN 'excluded_sender'
                ELSE 'bad_type' END AS reason
    FROM {LATEST_TRACKING_ROWS} GROUP BY 1, 2 HAVING count(*) FILTER ({IS_RESENDABLE}) = 0
)
SELECT * FROM hidden JOIN newest USING (third_party_number)
"""

SHADOWED_CUSTOMERS = f"""
SELECT sistema_origem, cnpj, survivor_id,
       count(DISTINCT cliente_id) AS hidden_ids, max(cliente_id) AS best_hidden_id
FROM (
    SELECT *, max(cliente_id) OVER (PARTITION BY sistema_origem, cnpj) AS survivor_id FROM {CUSTOMERS}
    WHERE {IS_PENDING} AND sistema_origem <> 'REPOM'
      AND cliente_id IS NOT NULL AND cnpj IS NOT NULL AND last_update_date IS NOT NULL
)
WHERE tipo_inscr IN (1, 2) AND last_update_date >= DATE '2024-01-24' AND {is_due()}
GROUP BY sistema_origem, cnpj, survivor_id HAVING NOT bool_or(cliente_id = survivor_id)
"""

COLLATERAL_STAMPS = f"""
{build_daily_sweeps_cte(1)}
SELECT cliente_id, cnpj, org_id, count(*) AS stamped_rows, count(*) FILTER ({IS_PENDING}) AS pending_rows
FROM {CUSTOMERS} s
WHERE {is_due()} AND cliente_id IN (SELECT entity_id FROM sent WHERE branch <> 'establishment')
  AND NOT EXISTS (
      SELECT 1 FROM sent
      WHERE branch <> 'establishment' AND entity_id = cliente_id AND third_party_number = cnpj
        AND sent.org_id IS NOT DISTINCT FROM s.org_id
  )
GROUP BY ALL
"""

NUMBERS_RESENT_TWICE = f"""
{build_daily_sweeps_cte(1)}
SELECT third_party_number,
       count(*) FILTER (branch <> 'establishment') AS customer_requests,
       count(*) FILTER (branch = 'establishment') AS establishment_requests,
       count(DISTINCT org_id) + bool_or(org_id IS NULL)::INT AS orgs, count(*) - orgs AS surplus
FROM sent GROUP BY third_party_number HAVING count(*) >= 2
"""

NEEDLESS_RESENDS = f"""
WITH open_rows AS (
    SELECT third_party_number, request_id, request_date FROM {LATEST_TRACKING_ROWS}
    WHERE request_date >= DATE '2024-01-24' AND {IS_RESENDABLE}
)
SELECT open_rows.*, min(answered_at) AS first_answered_at, count(DISTINCT answer_id) AS answers
FROM open_rows JOIN {ANSWERS} USING (request_id)
WHERE answered_at >= request_date AND NOT {IS_UNANSWERED} GROUP BY ALL
"""
