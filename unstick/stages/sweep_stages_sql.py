"""DuckDB reference queries for the sweep stages, used by the tests."""

from collections.abc import Callable

from unstick.plans import sweeps_sql
from unstick.plans.sweeps_sql import (
    BACKLOG_GATES,
    IS_MAX_ESTABLISHMENT_ID,
    IS_MAX_PENDING_ESTABLISHMENT_ID,
)
from unstick.sources.tables_sql import ESTABLISHMENTS, IS_PENDING

_REGISTRATION_PROJECTION = (
    "* RENAME (estabelecimento_id AS entity_id), 'ESTABELECIMENTO' AS entity_type"
)


def _union_all_branches(build_subquery: Callable[[str], str]) -> str:
    branches = ("customer_cnpj", "customer_cpf", "establishment")
    return " UNION ALL ".join(
        f"SELECT * FROM {build_subquery(branch)}" for branch in branches
    )


ESTABLISHMENT_GATE_SURVIVOR = f"SELECT {_REGISTRATION_PROJECTION} FROM {ESTABLISHMENTS} s WHERE {IS_MAX_ESTABLISHMENT_ID}"

ESTABLISHMENT_SURVIVOR = f"""
SELECT {_REGISTRATION_PROJECTION}, {IS_MAX_PENDING_ESTABLISHMENT_ID} AS is_highest_pending
FROM {ESTABLISHMENTS} s WHERE {IS_PENDING} AND estabelecimento_id IS NOT NULL AND cnpj IS NOT NULL
"""

JOIN_BACKLOG = f"SELECT *, count(*) AS pairs FROM ({_union_all_branches(sweeps_sql.gate_pairs)}) GROUP BY ALL"

BACKLOG_CNPJ = (
    f"SELECT * EXCLUDE (branch) FROM ({BACKLOG_GATES}) WHERE branch = 'customer_cnpj'"
)

BACKLOG_CPF = (
    f"SELECT * EXCLUDE (branch) FROM ({BACKLOG_GATES}) WHERE branch = 'customer_cpf'"
)

BACKLOG_ESTABLISHMENT = (
    f"SELECT * EXCLUDE (branch) FROM ({BACKLOG_GATES}) WHERE branch = 'establishment'"
)

JOIN_CANDIDATES = _union_all_branches(sweeps_sql.candidates)

FIRST_DOC_PER_ENTITY = _union_all_branches(sweeps_sql.queue)

BACKLOG_GATE = f"""
SELECT * FROM ({FIRST_DOC_PER_ENTITY}) WHERE branch IN (SELECT branch FROM ({BACKLOG_GATES}) WHERE has_backlog = 1)
"""

CAP_RESENDS = _union_all_branches(sweeps_sql.sent)
