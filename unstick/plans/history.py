"""Request history maintenance: partition by day, merge bureau answers and append resent requests."""

from __future__ import annotations

from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.predicates import is_unanswered
from unstick.plans.sweep_run import Sweep
from unstick.plans.sweeps import SweepOptions, run_sweeps
from unstick.sources.history import HistoryStore
from unstick.sources.runs import RunStore
from unstick.sources.schemas import ANSWERS, TRACKING
from unstick.sources.tables import Source, open_tables
from unstick.sources.updates import without_published_updates


def merge_bureau_answers(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge bureau answers into the history and publish it, so that sweeps stop resending answered requests.

    The result is partitioned by day. After the first call, only partitions with new answers or changed input are
    written. Answers with no matching request are quarantined.
    """
    store = RunStore(spark, out_dir)
    tables = without_published_updates(open_tables(spark, source), store)
    history = HistoryStore(store)
    history.merge(run_id, tables.read(TRACKING), tables.read(ANSWERS))
    return history.read().drop("request_day")


def append_resends(history: HistoryStore, sweep: Sweep) -> None:
    """Append a published sweep's requests to the history as unanswered rows. Idempotent per run."""
    if not sweep.run.published:
        raise ValueError(
            f"run {sweep.run.run_id} is not published, so its requests have not gone out"
        )
    resends_df = TRACKING.conform(
        sweep.requests().withColumn("request_date", sweep.policy.clock())
    )
    history.add_resends(f"history-of-{sweep.run.run_id}", resends_df)


def record_resends(
    spark: SparkSession, source: Source, **options: Unpack[SweepOptions]
) -> DataFrame:
    """Run the daily sweeps, append their requests to the stored history, and return that history.

    New input is loaded into the history before the append. If the run id is already published, no sweep is run.
    """
    sweep = run_sweeps(spark, source, **options)
    history = HistoryStore(sweep.run.store)
    history.load(
        without_published_updates(sweep.tables, sweep.run.store).read(TRACKING)
    )
    append_resends(history, sweep)
    return history.read().drop("request_day")


def store_tracking_by_day(
    spark: SparkSession,
    source: Source,
    *,
    reload_day: date = defaults.POLICY.days_ago(1),
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the new or changed daily partitions of the history, and always reload `reload_day`.

    Merged answers and appended resends are preserved. Returns the stored history's daily counts of rows,
    unanswered rows and distinct tax numbers.
    """
    store = RunStore(spark, out_dir)
    tracking_df = without_published_updates(open_tables(spark, source), store).read(
        TRACKING
    )
    history = HistoryStore(store)
    history.load(tracking_df)
    history.replace_days(run_id, tracking_df, [reload_day])
    return (
        history.read()
        .groupBy("request_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_unanswered()).alias("unanswered"),
            F.count_distinct("third_party_number").alias("numbers"),
        )
    )
