"""Sweep jobs: resend unanswered bureau requests, oldest first up to a cap, and stamp their rows with the run time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import (
    BRANCHES,
    CUSTOMER_BRANCHES,
    CUSTOMER_CNPJ,
    CUSTOMER_CPF,
    ESTABLISHMENT,
    Branch,
)
from unstick.functions.policy import RetryPolicy
from unstick.operators.requests import get_waiting_requests
from unstick.plans.sweep_run import BUREAU_OUTBOX_BY_RUN, BacklogDrain, Sweep
from unstick.sources.runs import RunOptions, RunStore
from unstick.sources.schemas import CUSTOMERS, ESTABLISHMENTS, STAGED_TABLES, TRACKING
from unstick.sources.tables import Source, open_tables
from unstick.sources.workspace import materialize

_SHORT_REQUEST = ("branch", "entity_id", "org_id", "third_party_number", "request_id")


class SweepOptions(RunOptions, total=False):
    """Keyword arguments that the sweep jobs forward to `run_sweeps`."""

    policy: RetryPolicy
    deduplicate_establishments: bool
    max_sends: int | None


def run_sweeps(
    spark: SparkSession,
    source: Source,
    branches: Sequence[Branch] = BRANCHES,
    *,
    policy: RetryPolicy = defaults.POLICY,
    deduplicate_establishments: bool = False,
    max_sends: int | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> Sweep:
    """Sweep the given branches and publish the results as one run."""
    run = RunStore(spark, out_dir).run(run_id)
    return Sweep(
        open_tables(spark, source),
        run,
        policy,
        branches,
        deduplicate_establishments,
        max_sends,
    ).finish()


def sweep_customer_cnpj(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Resend and return the unanswered requests of pending company (CNPJ) customers."""
    return run_sweeps(spark, source, [CUSTOMER_CNPJ], **options).requests()


def sweep_customer_cpf(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Resend and return the unanswered requests of pending individual (CPF) customers."""
    return run_sweeps(spark, source, [CUSTOMER_CPF], **options).requests()


def sweep_establishment(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Resend the unanswered requests of pending establishments, once for every id of a tax number.

    The backlog check counts only the highest id per tax number, so it can skip the sweep even if other ids are due.
    """
    return run_sweeps(spark, source, [ESTABLISHMENT], **options).requests()


def sweep_establishment_deduplicated(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Run `sweep_establishment`, resending only for the highest pending id of each tax number."""
    return sweep_establishment(
        spark, source, **{**options, "deduplicate_establishments": True}
    )


def daily_sweep_run(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Run the three daily sweeps, each with the full cap. The CPF sweep skips customer ids sent by the CNPJ sweep."""
    return run_sweeps(spark, source, BRANCHES, **options).requests()


def stamp_customers(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Run both customer sweeps, and return the stamped customer snapshot."""
    return run_sweeps(spark, source, CUSTOMER_BRANCHES, **options).snapshot(CUSTOMERS)


def stamp_establishments(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Run the establishment sweep, and return the stamped establishment snapshot."""
    return run_sweeps(spark, source, [ESTABLISHMENT], **options).snapshot(
        ESTABLISHMENTS
    )


def sweep_restart_after_stop(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str = "recovery-drill",
) -> DataFrame:
    """Test recovery by stopping the CNPJ customer sweep between saving requests and stamping, then restarting twice.

    Returns the counts of published `requests` and `stamped_rows` per id. Run it against a new storage backend to
    verify that restarts neither lose nor duplicate data.
    """
    tables = open_tables(spark, source)
    out_dir = RunStore(spark, out_dir).folder.path

    def create_sweep() -> Sweep:
        return Sweep(
            tables, RunStore(spark, out_dir).run(run_id), policy, [CUSTOMER_CNPJ]
        )

    create_sweep().save_requests()
    create_sweep().finish()
    sweep = create_sweep().finish()

    def get_stamped_rows(customers_df: DataFrame, weight: int) -> DataFrame:
        stamped_df = customers_df.filter(
            F.col("program_update_date") == sweep.policy.clock()
        )
        return stamped_df.selectExpr(
            "cliente_id AS entity_id", "0 AS requests", f"{weight} AS stamped_rows"
        )

    # Diff the snapshot against the input, so that the check does not rely on the run's own change sets.
    return (
        sweep.requests()
        .selectExpr("entity_id", "1 AS requests", "0 AS stamped_rows")
        .union(get_stamped_rows(sweep.snapshot(CUSTOMERS), 1))
        .union(get_stamped_rows(tables.read(CUSTOMERS), -1))
        .groupBy("entity_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("stamped_rows").alias("stamped_rows"),
        )
        .filter("requests <> 0 OR stamped_rows <> 0")
    )


def sweep_until_drained(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Drain the entire CNPJ customer backlog in one day, in capped runs numbered from 1."""
    run = RunStore(spark, out_dir).run(run_id)
    BacklogDrain(open_tables(spark, source), run, policy, [CUSTOMER_CNPJ]).finish()
    return run.read(BUREAU_OUTBOX_BY_RUN).select("run_number", *_SHORT_REQUEST)


def sweep_consecutive_days(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    days: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily sweeps for `days` days starting at `policy.now`, each on the previous day's stamped snapshots.

    Each day is published as the run `sweep-<date>` before the next starts, so rerunning with the
    same `out_dir` resumes at the first unfinished day.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    tables = open_tables(spark, source, check=[TRACKING])
    store = RunStore(spark, out_dir)
    # The first day's lookback window contains all the later ones, so the history is read only once.
    waiting_df = materialize(get_waiting_requests(tables.lookback(policy), policy))
    request_dfs = []
    for offset in range(days):
        day_policy = policy.at(policy.now + timedelta(days=offset))
        sweep = Sweep(
            tables,
            store.run(f"sweep-{day_policy.today}"),
            day_policy,
            waiting=waiting_df,
        ).finish()
        request_dfs.append(
            sweep.requests().select(
                F.to_date(day_policy.clock()).alias("run_day"), *_SHORT_REQUEST
            )
        )
        tables = tables.replacing(
            **{table.name: sweep.snapshot(table) for table in STAGED_TABLES}
        )
    return reduce(DataFrame.union, request_dfs)
