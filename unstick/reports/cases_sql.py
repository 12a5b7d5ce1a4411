"""DuckDB reference queries used to test the command and case reports."""

from unstick.plans.dispatch_sql import DISPATCH_COMMANDS
from unstick.plans.replays_sql import CONTRACT_HANDLERS
from unstick.sources.tables_sql import (
    COMMANDS,
    PENDING_REGISTRATIONS,
    REGISTRATIONS,
    WORKLIST,
)

_CASE_KEYS = f"""(
    SELECT DISTINCT comentario AS case_tag, valor1, sistema_pedido FROM {WORKLIST}
    WHERE comentario IS NOT NULL AND valor1 IS NOT NULL AND sistema_pedido IS NOT NULL
)"""

COMMAND_OUTCOMES = f"""
WITH counted AS (
    SELECT command_id, chamado,
           CASE opcao WHEN 0 THEN 'messages' WHEN 1 THEN 'contracts' WHEN 2 THEN 'bureau' END AS job,
           if(chamado IS NULL, 'by_key', 'by_case') AS mode, count(outbox) AS sent_rows
    FROM {COMMANDS} LEFT JOIN ({DISPATCH_COMMANDS}) USING (command_id) GROUP BY ALL
)
SELECT * EXCLUDE (chamado),
       CASE WHEN job IS NULL THEN 'ignored'
            WHEN sent_rows > 0 THEN 'sent'
            WHEN job <> 'bureau' AND mode = 'by_key' THEN 'rejected'
            WHEN job = 'messages' AND chamado IN (SELECT comentario FROM {WORKLIST}) THEN 'rejected'
            ELSE 'empty' END AS outcome
FROM counted
"""

REPEATED_COMMANDS = f"""
SELECT command_id, previous_command_id, gap // 1000000 AS gap_seconds
FROM (
    SELECT command_id, lag(command_id) OVER same_call AS previous_command_id,
           epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER same_call) AS gap
    FROM {COMMANDS} WHERE submitted_at IS NOT NULL
    WINDOW same_call AS (PARTITION BY opcao, correlation, origem, tipo, chamado ORDER BY submitted_at, command_id)
)
WHERE gap <= 86400000000
"""

CONTRACT_ROUTES_PER_CASE = f"""
SELECT comentario AS case_tag, count(*) FILTER (route = 'TEP') AS tep_rows,
       count(*) FILTER (route = 'CN') AS cn_rows, count(*) FILTER (route = 'NGAT') AS ngat_rows,
       count(*) - count(route) AS skipped_rows
FROM {WORKLIST} LEFT JOIN {CONTRACT_HANDLERS} ON origin = sistema_pedido WHERE comentario IS NOT NULL GROUP BY ALL
"""

CASE_ORIGIN_MISMATCHES = f"""
SELECT comentario AS case_tag, entity_type, entity_id, sistema_origem, count(*) AS pending_rows
FROM (SELECT DISTINCT comentario, valor1 FROM {WORKLIST} WHERE comentario IS NOT NULL) listed
JOIN {PENDING_REGISTRATIONS} ON entity_id = valor1
WHERE NOT EXISTS (
    SELECT 1 FROM {_CASE_KEYS} k
    WHERE k.case_tag = listed.comentario AND k.valor1 = entity_id AND k.sistema_pedido = sistema_origem
)
GROUP BY ALL
"""

CASE_PROGRESS = f"""
WITH listed AS (
    SELECT comentario, valor1,
           EXISTS (SELECT 1 FROM {PENDING_REGISTRATIONS} WHERE entity_id = valor1) AS pending,
           EXISTS (SELECT 1 FROM {REGISTRATIONS} WHERE entity_id = valor1) AS known
    FROM {WORKLIST} WHERE comentario IS NOT NULL
)
SELECT comentario AS case_tag, count(*) AS listed_rows, count(DISTINCT valor1) AS listed_ids,
       count(DISTINCT valor1) FILTER (pending) AS pending_ids,
       count(DISTINCT valor1) FILTER (known AND NOT pending) AS settled_ids,
       count(DISTINCT valor1) FILTER (NOT known) AS unknown_ids,
       pending_ids / nullif(listed_ids, 0) AS pending_share
FROM listed GROUP BY comentario
"""

CASE_OVERLAP = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY case_tag) AS size FROM {_CASE_KEYS})
SELECT a.case_tag AS case_a, b.case_tag AS case_b, count(*) AS shared_keys,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b USING (valor1, sistema_pedido)
WHERE a.case_tag < b.case_tag GROUP BY a.case_tag, b.case_tag, a.size, b.size
"""

LINKED_CASES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.case_tag, b.case_tag AS neighbour
    FROM {_CASE_KEYS} a JOIN {_CASE_KEYS} b USING (valor1, sistema_pedido)
), reached AS (
    SELECT DISTINCT comentario AS origin, comentario AS case_tag FROM {WORKLIST}
    WHERE comentario IS NOT NULL AND comentario NOT IN (SELECT case_tag FROM links WHERE neighbour < case_tag)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (case_tag) WHERE neighbour > origin
), members AS (
    SELECT case_tag, min(origin) AS incident FROM reached GROUP BY ALL
), incidents AS (
    SELECT incident, count(DISTINCT case_tag) AS incident_cases,
           count(DISTINCT (valor1, sistema_pedido)) FILTER (valor1 IS NOT NULL) AS incident_keys
    FROM members LEFT JOIN {_CASE_KEYS} USING (case_tag) GROUP BY ALL
)
SELECT * FROM members JOIN incidents USING (incident)
"""
