"""A table that a stream updates incrementally, without a full rewrite on every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unstick.operators.joins import lookup
from unstick.sources.runs import Outputs, Run
from unstick.sources.schemas import Table
from unstick.streaming.runner import BatchRuns

# Every 16th batch compacts the last 16 batches, including itself, every 256th the last 256, and so on, so write
# amplification and directories per read grow only logarithmically. Existing tables depend on this value.
FOLD_EVERY = 16


def keep_latest_by_key(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""

    def merge(changes_df: DataFrame) -> DataFrame:
        value_columns = [column for column in changes_df.columns if column not in key]
        latest_df = changes_df.groupBy(*key).agg(
            F.max_by(F.struct(*value_columns), "batch_id").alias("latest")
        )
        return latest_df.select(*key, "latest.*")

    return merge


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: each batch publishes only its changed rows, and `merge` reduces them to one per key.

    A change whose `deleted` column is true is a tombstone for its key.
    """

    batches: BatchRuns
    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest published batch."""
        return self._current(self._stored(self.batches.last_batch()))

    def follow(
        self,
        stream_df: DataFrame,
        get_changes: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, _: batch_df,
        output_mode: str = "append",
        every: str | None = None,
    ) -> StreamingQuery:
        """Apply `get_changes(batch_df, batch_id)` for each micro-batch. By default, apply the batch as is."""

        def save_batch(batch_df: DataFrame, run: Run, batch_id: int) -> None:
            run.save(
                "changes",
                lambda: self.updated(batch_id, get_changes(batch_df, batch_id)),
            )

        return self.batches.start(stream_df, save_batch, output_mode, every)

    def rows_before(
        self, batch_id: int, keys_df: DataFrame, recency_filter: Column
    ) -> DataFrame:
        """Return the rows matching `keys_df` and `recency_filter` as of the previous batch, merging only those.

        `recency_filter` lets the scan skip old files. If a row satisfies it, all its later versions must too.
        """
        stored_df = self._stored(batch_id - 1).filter(recency_filter)
        return self._current(
            lookup(stored_df, keys_df.distinct(), keys_df.columns, "semi")
        )

    def updated(self, batch_id: int, changes_df: DataFrame) -> Outputs:
        """Return the outputs a batch must save to apply its changes, compacting earlier batches when due."""
        version = F.lit(batch_id)
        first_compacted_id = _get_first_compacted_batch_id(batch_id)
        if first_compacted_id < batch_id:
            batch_changes_df = self._changes.conform(
                changes_df.withColumn("batch_id", version)
            )
            changes_df = self.merge(
                self._stored(batch_id - 1, first_compacted_id).union(batch_changes_df)
            )
        changes_df = self._changes.conform(changes_df.withColumn("batch_id", version))
        # Tombstones can be dropped when there is no earlier batch for them to override.
        return {
            self._changes: (
                changes_df.filter("deleted IS NOT TRUE")
                if first_compacted_id == 0
                else changes_df
            )
        }

    @property
    def _changes(self) -> Table:
        return Table(
            self.table.name,
            {**self.table.columns, "deleted": "boolean", "batch_id": "bigint"},
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return (
            self._changes.conform(self.merge(stored_df))
            .filter("deleted IS NOT TRUE")
            .drop("deleted", "batch_id")
        )

    def _stored(self, last_batch_id: int, first_batch_id: int = 0) -> DataFrame:
        runs = []
        while last_batch_id >= first_batch_id:
            runs.append(self.batches.run(last_batch_id))
            last_batch_id = _get_first_compacted_batch_id(last_batch_id) - 1
        return self.batches.store.read(self._changes, runs)


def _get_first_compacted_batch_id(batch_id: int) -> int:
    """Return the ID of the earliest batch whose changes are compacted into this batch's run."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * FOLD_EVERY) == 0:
        num_batches *= FOLD_EVERY
    return batch_id + 1 - num_batches
