"""Utilities for reading a table as a stream and publishing each micro-batch exactly once.

The streams set no watermark, because rows can arrive weeks late and must not be dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from unstick.functions.digests import checksum_sql
from unstick.sources.files import HadoopFolder
from unstick.sources.runs import Run, RunStore
from unstick.sources.schemas import Table
from unstick.sources.tables import Tables, cast_to_schema

BACKFILL_BATCHES = 3

# Upper bounds on files per micro-batch and rows per file in a backfill snapshot, regardless of table size.
MAX_FILES_PER_BATCH = 256
_MAX_ROWS_PER_FILE = 2_000_000

# By default Spark ignores files over a week older than the newest one, which could skip files moved in late.
_ANY_AGE = "36500d"


class InputChangedError(RuntimeError):
    """Raised when a source that cannot be read incrementally has changed since the stream first read it."""


def read_inbox(
    spark: SparkSession,
    table: Table,
    folder: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    stored_as: StructType | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, casting to the table's schema and converting empty strings to null.

    `stored_as` is the physical schema, for files that store numeric columns as strings.
    """
    reader = spark.readStream.schema(stored_as or table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return table.empty_as_null(
        cast_to_schema(table, reader.option("maxFileAge", _ANY_AGE).parquet(folder))
    )


def backfill(
    tables: Tables, table: Table, store: RunStore, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Read an existing table as a stream of at least `batches` micro-batches, given enough files or rows.

    A directory is streamed in place regardless of its contents, so files added later are picked up. A single file
    or a DataFrame cannot be read incrementally. It is snapshotted once to files under the store, and a restart
    raises `InputChangedError` if its rows have changed since.
    """
    source_df = tables.raw(table).select(*table.columns)
    folder = tables.path(table)
    metadata_run = store.run("backfill")
    if (
        folder is None
        or not HadoopFolder(tables.spark, folder).is_folder()
        or metadata_run.recall(table.name)
    ):
        row_count, checksum = source_df.selectExpr(
            "count(*)", f"string({checksum_sql(table.columns)})"
        ).first()

        def write_snapshot() -> dict:
            path = f"{store.folder.path}/inbox/{table.name}/{uuid.uuid4().hex}"
            source_df.write.option(
                "maxRecordsPerFile", min(ceil(row_count / batches), _MAX_ROWS_PER_FILE)
            ).parquet(path)
            return {"folder": path, "content": [row_count, checksum]}

        snapshot = metadata_run.remember(table.name, write_snapshot)
        if snapshot.get("content") != [row_count, checksum]:
            raise InputChangedError(
                f"{table.name} has changed since this stream first read it;"
                " to follow a table that grows, keep it as a folder of files and use a new output folder"
            )
        folder = snapshot["folder"]
    file_count = len(
        tables.spark.read.schema(source_df.schema).parquet(folder).inputFiles()
    )
    files_per_batch = min(max(file_count // batches, 1), MAX_FILES_PER_BATCH)
    return read_inbox(tables.spark, table, folder, files_per_batch, source_df.schema)


@dataclass(frozen=True)
class BatchRuns:
    """Manages the runs that a named stream publishes to a store, one per micro-batch.

    The stream's checkpoint is kept in the same store, so its batch IDs and runs stay in sync.
    """

    store: RunStore
    name: str

    def run(self, batch_id: int) -> Run:
        return self.store.run(f"{self.name}.{batch_id:09d}")

    def owns(self, run: Run) -> bool:
        return run.run_id.rpartition(".")[0] == self.name

    def last_batch(self) -> int:
        """Return the ID of the latest published batch, or -1 if there is none."""
        run_id_parts = (run_id.rpartition(".") for run_id in self.store.run_ids())
        return max(
            (int(batch_id) for name, _, batch_id in run_id_parts if name == self.name),
            default=-1,
        )

    def start(
        self,
        stream_df: DataFrame,
        save_batch: Callable[[DataFrame, Run, int], object],
        output_mode: str = "append",
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `save_batch(batch_df, run, batch_id)` on each micro-batch and publishes the run.

        The query stops after processing all available input. If `every` sets a trigger interval such as
        "1 minute", it runs until stopped.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            run = self.run(batch_id)
            if run.started:
                # A retry skips steps that are already saved, but Spark must still process the batch to update state.
                batch_df.write.format("noop").mode("append").save()
            if not run.published:
                save_batch(batch_df, run, batch_id)
                run.publish()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(publish_batch)
            .option(
                "checkpointLocation",
                f"{self.store.folder.path}/checkpoints/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )
