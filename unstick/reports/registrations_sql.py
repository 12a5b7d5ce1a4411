"""DuckDB reference queries for the registration reports, used to compute expected results in tests."""

from unstick.sources.tables_sql import (
    CUSTOMERS,
    IS_PENDING,
    IS_UNANSWERED,
    LATEST_TRACKING_ROWS,
    PENDING_REGISTRATIONS,
    REGISTRATIONS,
    TRACKING,
    VALID_CHANGES,
)

MISSPELT_TAX_NUMBERS = f"""
WITH staged AS (
    SELECT cnpj, ltrim(regexp_replace(cnpj, '[^0-9]', '', 'g'), '0') AS core, count(*) AS registrations
    FROM {REGISTRATIONS} GROUP BY ALL
), requested AS (
    SELECT third_party_number, ltrim(regexp_replace(third_party_number, '[^0-9]', '', 'g'), '0') AS core,
           count(*) AS requests
    FROM {TRACKING} GROUP BY ALL
)
SELECT cnpj, third_party_number, registrations, requests
FROM staged JOIN requested USING (core) WHERE core <> '' AND cnpj <> third_party_number
"""

RECONCILE_TAX_NUMBERS = f"""
WITH staged AS (
    SELECT cnpj AS tax_number,
           count(*) FILTER ({IS_PENDING} AND entity_type = 'CLIENTE') AS customers,
           count(*) FILTER ({IS_PENDING} AND entity_type = 'ESTABELECIMENTO') AS establishments
    FROM {REGISTRATIONS} GROUP BY ALL
), requested AS (
    SELECT third_party_number AS tax_number, count(*) AS sends, max(request_date) AS newest_request_date
    FROM {TRACKING} GROUP BY ALL
)
SELECT tax_number, coalesce(customers, 0) AS pending_customers,
       coalesce(establishments, 0) AS pending_establishments, coalesce(sends, 0) AS requests,
       newest_request_date,
       CASE WHEN customers IS NULL THEN 'unregistered'
            WHEN customers + establishments = 0 THEN 'settled'
            WHEN newest_request_date IS NULL THEN 'never_requested'
            WHEN tax_number IN (SELECT third_party_number FROM {LATEST_TRACKING_ROWS} WHERE NOT {IS_UNANSWERED})
                THEN 'answered'
            WHEN newest_request_date >= DATE '2024-01-24' THEN 'waiting'
            ELSE 'expired' END AS state
FROM staged FULL JOIN requested USING (tax_number) WHERE tax_number IS NOT NULL
"""

REQUEST_ID_MISMATCHES = f"""
SELECT * FROM (
    SELECT DISTINCT entity_type, entity_id, cnpj, request_id,
           CASE WHEN request_id IS NULL THEN 'missing'
                WHEN NOT EXISTS (SELECT 1 FROM {TRACKING} t WHERE t.request_id = s.request_id) THEN 'unknown'
                WHEN NOT EXISTS (
                    SELECT 1 FROM {TRACKING} t WHERE t.request_id = s.request_id AND third_party_number = cnpj
                ) THEN 'other_number'
                WHEN NOT EXISTS (
                    SELECT 1 FROM {LATEST_TRACKING_ROWS} n WHERE n.request_id = s.request_id AND third_party_number = cnpj
                ) THEN 'superseded' END AS problem,
           (SELECT max(n.request_id) FROM {LATEST_TRACKING_ROWS} n WHERE third_party_number = cnpj) AS newest_request_id
    FROM {PENDING_REGISTRATIONS} s WHERE entity_id IS NOT NULL AND cnpj IS NOT NULL
)
WHERE problem IS NOT NULL
"""

REQUESTS_AROUND_UPDATE = f"""
WITH changes AS (
    SELECT DISTINCT cliente_id, cnpj, last_update_date FROM {CUSTOMERS}
    WHERE {IS_PENDING} AND cliente_id IS NOT NULL AND cnpj IS NOT NULL AND last_update_date IS NOT NULL
), instants AS (
    SELECT third_party_number, request_date, max(request_id) AS request_id FROM {TRACKING}
    WHERE third_party_number IS NOT NULL AND request_date IS NOT NULL GROUP BY ALL
)
SELECT changes.*, earlier.request_date AS previous_request_date,
       later.request_date AS next_request_date, later.request_id AS next_request_id
FROM changes
ASOF LEFT JOIN instants earlier ON cnpj = earlier.third_party_number AND last_update_date > earlier.request_date
ASOF LEFT JOIN instants later ON cnpj = later.third_party_number AND last_update_date <= later.request_date
"""

PENDING_SPELLS = f"""
WITH ordered AS (
    SELECT *, coalesce(change_type = 'U' AND {IS_PENDING}, false) AS pending,
           row_number() OVER history AS place, lead(last_update_date) OVER history AS next_date,
           count(*) FILTER (NOT pending) OVER history AS interruptions
    FROM {VALID_CHANGES}
    WINDOW history AS (PARTITION BY cliente_id, sistema_origem, org_id ORDER BY last_update_date, change_id)
)
SELECT first(change_id ORDER BY place) AS first_change_id, cliente_id, sistema_origem, org_id,
       min(last_update_date) AS started_at, last(next_date ORDER BY place) AS ended_at, count(*) AS changes
FROM ordered WHERE pending GROUP BY cliente_id, sistema_origem, org_id, interruptions
"""

BACKLOG_AGING = f"""
WITH aged AS (
    SELECT *, CASE WHEN last_update_date IS NULL THEN 'unknown'
                   WHEN last_update_date >= DATE '2024-01-24' THEN '0-7'
                   WHEN last_update_date >= DATE '2024-01-01' THEN '8-30'
                   ELSE '31+' END AS age_band
    FROM {PENDING_REGISTRATIONS}
)
SELECT (3 - grouping(entity_type) - grouping(sistema_origem) - grouping(age_band))::INT AS depth,
       entity_type, sistema_origem, age_band, count(*) AS pending_rows, count(DISTINCT cnpj) AS numbers,
       count(*) - count(program_update_date) AS never_stamped
FROM aged GROUP BY ROLLUP (entity_type, sistema_origem, age_band) HAVING count(*) > 0
"""

CUSTOMER_CLUSTERS = f"""
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT cliente_id, sistema_origem, dense_rank() OVER (ORDER BY cliente_id, sistema_origem) AS who,
           if(regexp_full_match(cnpj, '[0-9]+') AND length(cnpj) IN (11, 14) AND trim(cnpj, cnpj[1]) <> '',
              cnpj, NULL) AS number
    FROM {CUSTOMERS} WHERE cliente_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.who, b.who AS neighbour FROM holdings a JOIN holdings b USING (number)
), reached AS (
    SELECT DISTINCT who AS origin, who FROM holdings
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (who) WHERE neighbour > origin
), members AS (
    SELECT * FROM holdings JOIN (SELECT who, min(origin) AS cluster FROM reached GROUP BY ALL) USING (who)
), clusters AS (
    SELECT cluster, min(number) AS first_number, max(cliente_id) AS highest_id,
           count(DISTINCT who) AS cluster_customers, count(DISTINCT number) AS cluster_numbers
    FROM members GROUP BY ALL
)
SELECT DISTINCT cliente_id, sistema_origem, first_number, highest_id, cluster_customers, cluster_numbers
FROM members JOIN clusters USING (cluster)
"""
