"""Append-only streams for support commands, new worklist rows and bureau answers.

Each `start_*` function accepts any streaming DataFrame. The corresponding `stream_*` job backfills from an
existing table, blocks until done, and returns the stored output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unstick.functions.predicates import is_pending, is_unanswered
from unstick.operators.replay import get_worklist_keys, route_contracts
from unstick.plans.dispatch import all_outboxes, dispatch, get_pending_commands
from unstick.sources.runs import Run, RunStore
from unstick.sources.schemas import (
    ANSWERS,
    COMMANDS,
    CONTRACT_OUTBOX,
    QUARANTINED_ANSWERS,
    STAGED_TABLES,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize, run_concurrently
from unstick.streaming.runner import BACKFILL_BATCHES, BatchRuns, backfill


def start_dispatch(
    commands_df: DataFrame, tables: Tables, store: RunStore, every: str | None = None
) -> StreamingQuery:
    """Dispatch commands as they arrive. A command's output and rejected rows are all published in one run.

    The worklist and staged tables are prefiltered once and refreshed only when their files change. Commands
    already processed by another job in the store are skipped.
    """
    batch_runs = BatchRuns(store, "dispatch")
    get_prefiltered_tables = lru_cache(maxsize=1)(
        lambda _versions: _narrow_for_commands(tables)
    )

    def dispatch_batch(batch_df: DataFrame, run: Run, _: int) -> None:
        prefiltered_tables = get_prefiltered_tables(
            tuple(map(tables.version, (WORKLIST, *STAGED_TABLES)))
        )
        other_runs = [
            stored_run for stored_run in store.runs() if not batch_runs.owns(stored_run)
        ]
        dispatch(
            prefiltered_tables, get_pending_commands(batch_df, store, other_runs), run
        )

    return batch_runs.start(commands_df, dispatch_batch, every=every)


def _narrow_for_commands(tables: Tables) -> Tables:
    """Materialize only what commands need: worklist rows with a case and each pending registration's max request ID."""

    def prefilter_table(table: Table) -> DataFrame:
        if table is WORKLIST:
            return materialize(
                tables.raw(WORKLIST)
                .select(*WORKLIST.columns)
                .filter("comentario <> ''")
            )
        pending_df = tables.read(table, is_pending()).drop(
            "last_update_date", "program_update_date"
        )
        key_columns = pending_df.drop("request_id").columns
        return table.conform(
            materialize(
                pending_df.groupBy(*key_columns).agg(
                    F.max("request_id").alias("request_id")
                )
            )
        )

    static_tables = (WORKLIST, *STAGED_TABLES)
    prefiltered_dfs = run_concurrently(
        tables.spark, [partial(prefilter_table, table) for table in static_tables]
    )
    return tables.replacing(
        **{table.name: df for table, df in zip(static_tables, prefiltered_dfs)}
    )


def stream_dispatch_commands(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the support commands into the three outboxes, processing each exactly once."""
    tables = open_tables(spark, source, check=[COMMANDS, WORKLIST, *STAGED_TABLES])
    store = RunStore(spark, out_dir)
    start_dispatch(
        backfill(tables, COMMANDS, store, batches), tables, store
    ).awaitTermination()
    return all_outboxes(store)


def start_contract_routing(
    worklist: DataFrame, store: RunStore, every: str | None = None
) -> StreamingQuery:
    """Route each worklist row that belongs to a case to the contract handler for its source system."""
    return BatchRuns(store, "route-contracts").start(
        route_contracts(get_worklist_keys(worklist)),
        lambda batch_df, run, _: run.write({CONTRACT_OUTBOX: batch_df}),
        every=every,
    )


def stream_route_contracts(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the worklist into the contract outbox."""
    tables = open_tables(spark, source, check=[WORKLIST])
    store = RunStore(spark, out_dir)
    start_contract_routing(
        backfill(tables, WORKLIST, store, batches), store
    ).awaitTermination()
    return store.read(CONTRACT_OUTBOX).drop("command_id")


def start_answer_ingest(
    answers: DataFrame, store: RunStore, every: str | None = None
) -> StreamingQuery:
    """Ingest each answer once, however late it is redelivered, and quarantine those missing required fields.

    Spark's state store retains every answer ID, so deduplication never has to scan the target table.
    """
    quarantine_reason = (
        F.when(F.isnull("request_id"), "no_request_id")
        .when(F.isnull("answered_at"), "no_time")
        .when(is_unanswered(), "no_status")
    )

    def save_batch(batch_df: DataFrame, run: Run, _: int) -> None:
        # Cache the batch for both writes so it passes through the state store only once.
        batch_df.persist().count()
        try:
            outputs = {
                ANSWERS: batch_df.filter("reason IS NULL"),
                QUARANTINED_ANSWERS: batch_df.filter("reason IS NOT NULL"),
            }
            run.write(outputs)
        finally:
            batch_df.unpersist()

    # Unlike an aggregation, streaming deduplication has no map-side combine. Deduplicate before the shuffle
    # to avoid skew: otherwise every copy of a heavily redelivered answer would go to the same task.
    def deduplicate_within_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, first_indices = np.unique(
                record_batch["answer_id"].to_numpy(), return_index=True
            )
            yield record_batch.take(first_indices)

    deduped_df = answers.mapInArrow(
        deduplicate_within_batches, answers.schema
    ).dropDuplicates(["answer_id"])
    return BatchRuns(store, "ingest-answers").start(
        deduped_df.withColumn("reason", quarantine_reason), save_batch, every=every
    )


def stream_ingest_answers(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the bureau's answer messages into a table of distinct, valid answers."""
    tables = open_tables(spark, source, check=[ANSWERS])
    store = RunStore(spark, out_dir)
    start_answer_ingest(
        backfill(tables, ANSWERS, store, batches), store
    ).awaitTermination()
    return store.read(ANSWERS)
