"""The end-to-end daily pipeline, as a single job for a scheduler to call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unstick import defaults
from unstick.functions.policy import RetryPolicy
from unstick.operators.stamps import restore_stamps
from unstick.plans.history import append_resends, merge_bureau_answers
from unstick.plans.intake import upsert_customer_feed
from unstick.plans.sweeps import run_sweeps
from unstick.sources.history import HistoryStore
from unstick.sources.runs import Run, RunStore
from unstick.sources.schemas import CUSTOMERS, STAMPED_REGISTRATIONS
from unstick.sources.tables import Source, open_tables
from unstick.sources.updates import with_published_updates


def refresh_and_sweep(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the customer feed, merge bureau answers, run the sweeps, and append the resends to the history.

    Refreshing first avoids using up the sweep cap on requests answered or resolved overnight. Each step reads
    today's inputs plus earlier updates in `out_dir`. The steps are published as `feed-<date>`, `answers-<date>`
    and `sweep-<date>`, so a rerun on the same date only completes unfinished steps. Returns the sweep's
    requests.
    """
    store = RunStore(spark, out_dir)
    tables = with_published_updates(open_tables(spark, source), store)
    history = HistoryStore(store)
    out_dir = store.folder.path

    customers = upsert_customer_feed(
        spark, tables, out_dir=out_dir, run_id=f"feed-{policy.today}"
    )
    merge_bureau_answers(
        spark, tables, out_dir=out_dir, run_id=f"answers-{policy.today}"
    )

    # On a restart, another sweep may have updated retry timestamps since the feed was applied.
    customers = restore_stamps(
        customers,
        CUSTOMERS,
        store.read(STAMPED_REGISTRATIONS, _runs_after_feed(store, policy)),
    )
    refreshed_tables = tables.replacing(
        staged_customers=customers,
        request_tracking=history.read(since=policy.lookback_start),
    )
    sweep = run_sweeps(
        spark,
        refreshed_tables,
        policy=policy,
        out_dir=out_dir,
        run_id=f"sweep-{policy.today}",
    )
    append_resends(history, sweep)
    return sweep.requests()


def _runs_after_feed(store: RunStore, policy: RetryPolicy) -> list[Run]:
    feed_run = store.run(f"feed-{policy.today}")
    return [run for run in store.runs() if run.sequence > feed_run.sequence]
