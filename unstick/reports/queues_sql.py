"""DuckDB reference queries for the queue reports, used to compute expected results in tests."""

from unstick.plans import sweeps_sql
from unstick.plans.sweeps_sql import (
    IS_MAX_ESTABLISHMENT_ID,
    IS_SURVIVING_CUSTOMER,
    MAX_SENDS,
    SEND_ORDER,
)
from unstick.sources.tables_sql import CUSTOMERS, ESTABLISHMENTS, LATEST_TRACKING_ROWS

SWEEP_CAP = f"""
SELECT count(valor40) AS cap_rows, if(cap_rows = 1, max(valor40), NULL) AS cap,
       {MAX_SENDS}::DECIMAL(38, 0) AS max_sends,
       CASE cap_rows WHEN 0 THEN 'NO_DATA_FOUND' WHEN 1 THEN NULL ELSE 'TOO_MANY_ROWS' END AS error_code
FROM worklist
"""

BACKLOG_GATES = sweeps_sql.BACKLOG_GATES

LATEST_REQUESTS = f"SELECT * FROM {LATEST_TRACKING_ROWS}"

OPEN_REQUESTS = f"SELECT * FROM {sweeps_sql.open_requests()}"

CUSTOMER_SURVIVORS = f"SELECT * FROM {CUSTOMERS} s WHERE {IS_SURVIVING_CUSTOMER}"

ESTABLISHMENT_SURVIVORS = f"""
SELECT *, {IS_MAX_ESTABLISHMENT_ID} AS gate_survivor,
       estabelecimento_id = max(estabelecimento_id) OVER (PARTITION BY cnpj, status_processamento)
           AS status_survivor
FROM (
    SELECT estabelecimento_id, cnpj, status_processamento, count(*) AS row_count FROM {ESTABLISHMENTS}
    WHERE estabelecimento_id IS NOT NULL AND cnpj IS NOT NULL AND status_processamento IS NOT NULL
    GROUP BY ALL
) s
"""


def _build_ranked_queue_sql(branch: str) -> str:
    return f"SELECT *, rank() OVER (ORDER BY {SEND_ORDER}) AS queue_position FROM {sweeps_sql.queue(branch)}"


CUSTOMER_RESEND_QUEUE = f"{_build_ranked_queue_sql('customer_cnpj')} UNION ALL {_build_ranked_queue_sql('customer_cpf')}"

ESTABLISHMENT_RESEND_QUEUE = (
    f"SELECT * EXCLUDE (branch) FROM ({_build_ranked_queue_sql('establishment')})"
)

SWEEP_DRY_RUN = " UNION ALL ".join(
    f"""
    SELECT *, due_rows - sent_rows AS left_rows
    FROM (
        SELECT '{branch}' AS branch,
               (SELECT count(*) FROM ({OPEN_REQUESTS}) WHERE third_party_type = '{number_type}') AS open_numbers,
               (SELECT count(*) FROM {sweeps_sql.gate_pairs(branch)}) AS backlog_count,
               (SELECT count(*) FROM {sweeps_sql.queue(branch)}) AS due_rows,
               (SELECT count(*) FROM {sweeps_sql.sent(branch)}) AS sent_rows
    )"""
    for branch, number_type in (
        ("customer_cnpj", "CNPJ"),
        ("customer_cpf", "CPF"),
        ("establishment", "CNPJ"),
    )
)
