"""DuckDB reference queries that give the expected output of the sweep jobs in tests."""

from unstick.plans.replays_sql import PAYLOAD_COLUMNS
from unstick.sources.tables_sql import (
    CUSTOMERS,
    ESTABLISHMENTS,
    IS_PENDING,
    IS_RESENDABLE,
    IS_UNANSWERED,
    LATEST_TRACKING_ROWS,
)

TODAY = "DATE '2024-01-31'"

MAX_SENDS = (
    "(SELECT if(count(valor40) = 1, greatest(ceil(max(valor40)), 0), 0) FROM worklist)"
)

SEND_ORDER = "request_date, third_party_number, entity_id, org_id NULLS LAST"

# Branch name -> (table, id column, type code, tax number type).
_BRANCHES = {
    "customer_cnpj": (CUSTOMERS, "cliente_id", 2, "CNPJ"),
    "customer_cpf": (CUSTOMERS, "cliente_id", 1, "CPF"),
    "establishment": (ESTABLISHMENTS, "estabelecimento_id", 2, "CNPJ"),
}

# Predicates on a staged table aliased as `s`.
IS_SURVIVING_CUSTOMER = f"""s.cliente_id = (
    SELECT max(cliente_id) FROM {CUSTOMERS} o
    WHERE o.status_processamento = s.status_processamento AND o.sistema_origem = s.sistema_origem
      AND o.cnpj = s.cnpj AND o.last_update_date IS NOT NULL
)"""
IS_MAX_ESTABLISHMENT_ID = f"""s.estabelecimento_id = (
    SELECT max(estabelecimento_id) FROM {ESTABLISHMENTS} o WHERE o.cnpj = s.cnpj
)"""
IS_MAX_PENDING_ESTABLISHMENT_ID = f"""s.estabelecimento_id = (
    SELECT max(estabelecimento_id) FROM {ESTABLISHMENTS} o WHERE o.cnpj = s.cnpj AND o.{IS_PENDING}
)"""


def is_due(today: str = TODAY) -> str:
    return f"coalesce(program_update_date::DATE = {today} - 1, true)"


def open_requests(today: str = TODAY) -> str:
    return f"""(
        SELECT third_party_number, third_party_type, request_date,
               max(request_id) AS request_id, count(*) AS tied_rows
        FROM {LATEST_TRACKING_ROWS} WHERE request_date >= {today} - 7 AND {IS_RESENDABLE} GROUP BY ALL
    )"""


def gate_pairs(branch: str, staged: str | None = None, today: str = TODAY) -> str:
    """Build SQL for the (staged row, request) pairs in a branch's backlog count; `staged` overrides the input table."""
    table, id_column, type_code, number_type = _BRANCHES[branch]
    return f"""(
        SELECT '{branch}' AS branch, {id_column} AS entity_id, org_id, third_party_number
        FROM {staged or table} s JOIN {LATEST_TRACKING_ROWS} ON third_party_number = cnpj
        WHERE request_date >= {today} - 7 AND third_party_type = '{number_type}' AND {IS_UNANSWERED}
          AND {IS_PENDING} AND tipo_inscr = {type_code} AND sistema_origem <> 'REPOM' AND {is_due(today)}
          AND {IS_SURVIVING_CUSTOMER if table == CUSTOMERS else IS_MAX_ESTABLISHMENT_ID}
    )"""


def candidates(
    branch: str, staged: str | None = None, today: str = TODAY, also: str = "true"
) -> str:
    """Build SQL for the staged rows that match an open request, before deduplicating to one tax number per id."""
    table, id_column, type_code, number_type = _BRANCHES[branch]
    return f"""(
        SELECT '{branch}' AS branch, {id_column} AS entity_id, org_id, third_party_number,
               r.request_id, request_date
        FROM {staged or table} s JOIN {open_requests(today)} r ON third_party_number = cnpj
        WHERE third_party_type = '{number_type}' AND {id_column} IS NOT NULL AND {IS_PENDING}
          AND tipo_inscr = {type_code} AND sistema_origem <> 'REPOM' AND last_update_date >= {today} - 7
          AND {is_due(today)} AND {IS_SURVIVING_CUSTOMER if table == CUSTOMERS else also}
    )"""


def queue(
    branch: str, staged: str | None = None, today: str = TODAY, also: str = "true"
) -> str:
    return f"""(
        SELECT * FROM {candidates(branch, staged, today, also)}
        QUALIFY rank() OVER (PARTITION BY entity_id ORDER BY request_date, third_party_number) = 1
    )"""


def sent(
    branch: str, staged: str | None = None, today: str = TODAY, also: str = "true"
) -> str:
    return f"""(
        SELECT * FROM {queue(branch, staged, today, also)}
        WHERE EXISTS {gate_pairs(branch, staged, today)}
        QUALIFY row_number() OVER (ORDER BY {SEND_ORDER}) <= {MAX_SENDS}
    )"""


def build_daily_sweeps_cte(days: int) -> str:
    """Build a WITH clause chaining each day's sweeps and stamps, ending in `sent`, `customers` and `establishments`."""
    latest_snapshots = {CUSTOMERS: CUSTOMERS, ESTABLISHMENTS: ESTABLISHMENTS}
    ctes, outbox_queries = [], []
    for day in range(days):
        today = f"({TODAY} + {day})"
        for branch, (table, id_column, _, _) in _BRANCHES.items():
            outbox_cte = f"{branch}_{day}"
            snapshot_cte = f"after_{branch}_{day}"
            ctes.append(f"""
                {outbox_cte} AS MATERIALIZED {sent(branch, latest_snapshots[table], today)},
                {snapshot_cte} AS MATERIALIZED (
                    SELECT * REPLACE (
                        if({id_column} IN (SELECT entity_id FROM {outbox_cte}) AND {is_due(today)},
                           {today} + INTERVAL 12 HOURS, program_update_date) AS program_update_date
                    ) FROM {latest_snapshots[table]}
                )""")
            latest_snapshots[table] = snapshot_cte
            outbox_queries.append(f"SELECT {today} AS run_day, * FROM {outbox_cte}")
    return f"""
        WITH {", ".join(ctes)},
        sent AS ({" UNION ALL ".join(outbox_queries)}),
        customers AS (SELECT * FROM {latest_snapshots[CUSTOMERS]}),
        establishments AS (SELECT * FROM {latest_snapshots[ESTABLISHMENTS]})
    """


BACKLOG_GATES = " UNION ALL ".join(
    f"SELECT '{branch}' AS branch, count(*) AS backlog_count, (count(*) > 0)::INT AS has_backlog"
    f" FROM {gate_pairs(branch)}"
    for branch in _BRANCHES
)

SWEEP_CUSTOMER_CNPJ = (
    f"SELECT {PAYLOAD_COLUMNS}, entity_id FROM {sent('customer_cnpj')}"
)

SWEEP_CUSTOMER_CPF = f"SELECT {PAYLOAD_COLUMNS}, entity_id FROM {sent('customer_cpf')}"

SWEEP_ESTABLISHMENT = (
    f"SELECT {PAYLOAD_COLUMNS}, entity_id FROM {sent('establishment')}"
)

SWEEP_ESTABLISHMENT_DEDUPLICATED = f"SELECT {PAYLOAD_COLUMNS}, entity_id FROM {sent('establishment', also=IS_MAX_PENDING_ESTABLISHMENT_ID)}"

DAILY_SWEEP_RUN = (
    f"{build_daily_sweeps_cte(1)} SELECT {PAYLOAD_COLUMNS}, entity_id FROM sent"
)

STAMP_CUSTOMERS = f"{build_daily_sweeps_cte(1)} SELECT * FROM customers"

STAMP_ESTABLISHMENTS = f"{build_daily_sweeps_cte(1)} SELECT * FROM establishments"

SWEEP_CONSECUTIVE_DAYS = f"""
{build_daily_sweeps_cte(3)} SELECT run_day, branch, entity_id, org_id, third_party_number, request_id FROM sent
"""

SWEEP_RESTART_AFTER_STOP = f"""
SELECT entity_id, count(*) AS requests,
       (SELECT count(*) FROM {CUSTOMERS} WHERE cliente_id = entity_id AND {is_due()}) AS stamped_rows
FROM {sent("customer_cnpj")} GROUP BY entity_id
"""

SWEEP_UNTIL_DRAINED = f"""
WITH RECURSIVE remaining AS (
    SELECT 1 AS run_number, *, row_number() OVER (ORDER BY {SEND_ORDER}) <= {MAX_SENDS} AS fits
    FROM {queue("customer_cnpj")} WHERE {MAX_SENDS} > 0
    UNION ALL
    SELECT * REPLACE (
        run_number + 1 AS run_number, row_number() OVER (ORDER BY {SEND_ORDER}) <= {MAX_SENDS} AS fits
    )
    FROM (SELECT * FROM remaining QUALIFY NOT bool_or(fits) OVER (PARTITION BY entity_id))
)
SELECT run_number, branch, entity_id, org_id, third_party_number, request_id FROM remaining WHERE fits
"""
