"""Build the queue of due resends from pending registrations and waiting requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.branches import (
    Branch,
    number_type,
    branch_attribute,
    sweep_branch,
)
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import is_pending
from unstick.operators.joins import lookup
from unstick.operators.requests import get_waiting_requests
from unstick.operators.survivors import (
    deduplicate_customers,
    with_establishment_survivor_flags,
)
from unstick.sources.schemas import CUSTOMERS, ESTABLISHMENTS
from unstick.sources.tables import Tables

# Oldest request first. The remaining terms are tie-breakers that make a capped selection deterministic.
SEND_ORDER = (
    "request_date",
    "third_party_number",
    "entity_id",
    "org_id IS NULL",
    "org_id",
)


def match_backlog(
    tables: Tables,
    policy: RetryPolicy,
    branches: Sequence[Branch],
    deduplicate_establishments: bool = False,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """Return one row per registration row that counts towards a branch's gate or may be resent by its sweep.

    The gate and the sweep use different filters but share one join. `gate_pairs` is the number of unanswered
    requests that the gate matches to the row. `sendable` marks rows that the sweep may resend, which also
    requires a recent update and a request from a covered sender.

    Pass `waiting` to reuse a `get_waiting_requests` summary whose lookback window contains the policy's.
    """
    if waiting is None:
        waiting = get_waiting_requests(tables.lookback(policy), policy)
    else:
        waiting = waiting.filter(policy.in_lookback("request_date"))
    staged_tables = {branch.staged for branch in branches}
    pending_dfs = []
    if CUSTOMERS in staged_tables:
        pending_dfs.append(_pending_customers(tables, policy))
    if ESTABLISHMENTS in staged_tables:
        pending_dfs.append(
            _pending_establishments(tables, policy, deduplicate_establishments)
        )
    due_registrations = (
        reduce(DataFrame.unionByName, pending_dfs)
        .filter(policy.retry_due())
        .withColumn("branch", sweep_branch())
        .filter(F.col("branch").isin([branch.name for branch in branches]))
        .withColumn("third_party_type", number_type())
        .withColumnRenamed("cnpj", "third_party_number")
        # A sweep resends the request from the history, not the one stored on the registration.
        .drop("request_id")
    )
    return (
        lookup(
            due_registrations,
            waiting,
            ["third_party_number", "third_party_type"],
            "inner",
        )
        .withColumn("is_recent", policy.in_lookback("last_update_date"))
        .selectExpr(
            "branch",
            "entity_id",
            "org_id",
            "third_party_number",
            "request_id",
            "request_date",
            "if(in_gate, unanswered_rows, 0) AS gate_pairs",
            "(in_sweep AND is_recent AND open_rows > 0) IS TRUE AS sendable",
        )
    )


def _pending_customers(tables: Tables, policy: RetryPolicy) -> DataFrame:
    pending = tables.registrations(
        CUSTOMERS, where=is_pending() & policy.covers("sistema_origem")
    )
    return deduplicate_customers(pending).selectExpr(
        "*", "true AS in_gate", "true AS in_sweep"
    )


def _pending_establishments(
    tables: Tables, policy: RetryPolicy, deduplicate: bool
) -> DataFrame:
    """Return pending establishments with `in_gate` and `in_sweep` flags.

    The gate counts only a tax number's highest id across all statuses. The sweep includes every pending id, or
    only the highest if `deduplicate` is set.
    """
    pending = tables.registrations(
        ESTABLISHMENTS, where=is_pending() & policy.covers("sistema_origem")
    )
    return (
        with_establishment_survivor_flags(tables.registrations(ESTABLISHMENTS), pending)
        .withColumnRenamed("is_highest", "in_gate")
        .withColumn(
            "in_sweep", F.col("is_highest_pending") if deduplicate else F.lit(True)
        )
        .drop("is_highest_pending")
    )


def get_resend_candidates(matches: DataFrame) -> DataFrame:
    """Return the matches that a sweep may resend, each with the request it would reference."""
    return matches.filter("sendable").drop("gate_pairs", "sendable")


def build_resend_queue(matches: DataFrame) -> DataFrame:
    """Return all due resends, without applying a cap.

    Resending an id timestamps all its rows, so an id that matches several tax numbers is queued only for the
    one with the oldest request. All its rows for that tax number are included.
    """
    candidates = get_resend_candidates(matches)
    oldest_requests = (
        candidates.groupBy("branch", "entity_id")
        .agg(F.expr("min(struct(request_date, third_party_number)) AS first"))
        .select("branch", "entity_id", "first.*")
    )
    return lookup(candidates, oldest_requests, oldest_requests.columns, "semi")


def sum_by_branch(df: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Group by `branch` and sum all other columns, with zeros for a branch that has no rows."""
    branch_names = F.explode(F.lit([branch.name for branch in branches])).alias(
        "branch"
    )
    all_branches = df.sparkSession.range(1, numPartitions=1).select(branch_names)
    return (
        df.unionByName(all_branches, allowMissingColumns=True)
        .groupBy("branch")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in df.columns
                if name != "branch"
            )
        )
    )


def compute_backlog_gates(matches: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Return each branch's `backlog_count` and `has_backlog` (1 if its sweep may run, else 0)."""
    counts = sum_by_branch(
        matches.selectExpr("branch", "gate_pairs AS backlog_count"), branches
    )
    return counts.selectExpr("*", "CAST(backlog_count > 0 AS INT) AS has_backlog")


def build_empty_backlog_log(gates: DataFrame) -> DataFrame:
    """Return a log entry for each sweep with no backlog, using the count as the message."""
    return gates.filter("backlog_count = 0").select(
        F.lit(None).cast("bigint").alias("command_id"),
        branch_attribute(lambda branch: branch.sweep_job).alias("job"),
        F.lit("gate").alias("kind"),
        F.col("backlog_count").cast("string").alias("message"),
    )
