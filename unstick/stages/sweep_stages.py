"""Diagnostic stages for each step from the backlog to outgoing requests. Branches are evaluated independently.

The upstream stages are the reports `latest_requests`, `open_requests` and `customer_survivors`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import (
    BRANCHES,
    CUSTOMER_CNPJ,
    CUSTOMER_CPF,
    ESTABLISHMENT,
    Branch,
)
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import is_pending
from unstick.operators.backlog import (
    SEND_ORDER,
    get_resend_candidates,
    compute_backlog_gates,
    match_backlog,
    build_resend_queue,
)
from unstick.operators.cap import get_cap_setting
from unstick.operators.ordered import take_first_rows
from unstick.operators.survivors import with_establishment_survivor_flags
from unstick.sources.schemas import ESTABLISHMENTS, WORKLIST
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize


def establishment_gate_survivor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the establishment rows used by the backlog gate: those with the highest ID per tax number."""
    establishments_df = open_tables(spark, source).registrations(ESTABLISHMENTS)
    return (
        with_establishment_survivor_flags(establishments_df)
        .filter("is_highest")
        .select(*establishments_df.columns)
    )


def establishment_survivor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pending establishment rows used by the sweep, flagging those that deduplication would keep."""
    establishments_df = open_tables(spark, source).registrations(
        ESTABLISHMENTS, where=is_pending()
    )
    return with_establishment_survivor_flags(establishments_df).drop("is_highest")


def join_backlog(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Count the registration-request pairs that each registration contributes to its branch's backlog gate."""
    return (
        match_backlog(open_tables(spark, source), policy, BRANCHES)
        .filter("gate_pairs > 0")
        .groupBy("branch", "entity_id", "org_id", "third_party_number")
        .agg(F.sum("gate_pairs").alias("pairs"))
    )


def backlog_cnpj(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Compute the backlog gate for the company customer (CNPJ) sweep."""
    return _compute_branch_gate(open_tables(spark, source), policy, CUSTOMER_CNPJ)


def backlog_cpf(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Compute the backlog gate for the individual customer (CPF) sweep."""
    return _compute_branch_gate(open_tables(spark, source), policy, CUSTOMER_CPF)


def backlog_establishment(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Compute the backlog gate for the establishment sweep."""
    return _compute_branch_gate(open_tables(spark, source), policy, ESTABLISHMENT)


def join_candidates(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Join each registration that is due for a retry to the open request for its tax number."""
    return get_resend_candidates(
        match_backlog(open_tables(spark, source), policy, BRANCHES)
    )


def first_doc_per_entity(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the resend candidates, keeping only the first tax number per entity ID."""
    return build_resend_queue(
        materialize(match_backlog(open_tables(spark, source), policy, BRANCHES))
    )


def backlog_gate(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the queued resends for branches that have a backlog."""
    matches_df = materialize(
        match_backlog(open_tables(spark, source), policy, BRANCHES)
    )
    branches_with_backlog = [
        gate.branch
        for gate in compute_backlog_gates(matches_df, BRANCHES).collect()
        if gate.has_backlog
    ]
    return build_resend_queue(
        matches_df.filter(F.col("branch").isin(branches_with_backlog))
    )


def cap_resends(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the resends from `backlog_gate`, limited to the configured cap per branch."""
    max_sends = int(
        get_cap_setting(open_tables(spark, source).read(WORKLIST)).first().max_sends
    )
    resends_df = materialize(backlog_gate(spark, source, policy=policy))
    branch_dfs = (
        resends_df.filter(F.col("branch") == branch.name) for branch in BRANCHES
    )
    return reduce(
        DataFrame.union,
        (take_first_rows(branch_df, SEND_ORDER, max_sends) for branch_df in branch_dfs),
    )


def _compute_branch_gate(
    tables: Tables, policy: RetryPolicy, branch: Branch
) -> DataFrame:
    return compute_backlog_gates(
        match_backlog(tables, policy, [branch]), [branch]
    ).drop("branch")
