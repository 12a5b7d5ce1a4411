"""Deliver published outbox rows to the queues, the contract handlers and the bureau client.

Delivery is at-least-once, and every row has a `delivery_key` that is stable across attempts. A row is sent until its
receipt is published, and never afterwards. A restart or task retry can resend a row before then, so endpoints
must deduplicate on `delivery_key`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.policy import RetryPolicy
from unstick.operators.ordered import count_copies, repeat_rows
from unstick.plans.dispatch import dispatch_new_commands, get_pending_commands
from unstick.plans.sweeps import run_sweeps
from unstick.sources.files import HadoopFolder
from unstick.sources.runs import Run, RunStore
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    BUREAU_PAYLOAD,
    COMMANDS,
    OUTBOXES,
    STAGED_TABLES,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, open_tables
from unstick.sources.updates import with_published_updates
from unstick.sources.workspace import materialize, run_concurrently

# Receives rows from one run and outbox, each with its `delivery_key` and `destination`. Returns None if all were
# delivered, otherwise (delivery_key, error) for the failed rows. If it raises, no row counts as delivered.
Endpoint = Callable[[DataFrame], DataFrame | None]

# Opens a connection as a context manager that yields a function for sending one row.
ClientFactory = Callable[[], AbstractContextManager[Callable[[Row], None]]]

RECEIPTS = Table(
    "delivery_receipts",
    {
        "delivery_key": "string",
        "source_run": "string",
        "outbox": "string",
        "destination": "string",
        "command_id": "bigint",
        "payload": "string",
    },
)


class DeliveryError(RuntimeError):
    """Raised on partial delivery. Delivered rows have receipts, so the next attempt retries only the failed rows."""


def folder_endpoint(path: str) -> Endpoint:
    """Create an endpoint that writes Parquet partitioned by run and destination, for consumers that poll files."""

    def deliver_to_folder(df: DataFrame) -> None:
        spark, first_row = df.sparkSession, df.first()
        if first_row is None:
            return
        run_folder = f"source_run={first_row.source_run}"
        if HadoopFolder(spark, path).exists(run_folder):
            delivered_keys = spark.read.schema("delivery_key string").parquet(
                f"{path}/{run_folder}"
            )
            df = df.join(delivered_keys, "delivery_key", "anti")
        df.write.mode("append").partitionBy("source_run", "destination").parquet(path)

    return deliver_to_folder


def client_endpoint(connect: ClientFactory) -> Endpoint:
    """Create an endpoint that calls a client on the executors, with one connection per partition.

    The client should forward each row's `delivery_key` as the receiver's idempotency key. After the first error,
    the rest of the partition is deferred to the next delivery attempt.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as send:
            for batch in batches:
                for offset, row in enumerate(batch.to_pylist()):
                    try:
                        send(Row(**row))
                    except Exception as error:
                        for unsent in chain([batch[offset:]], batches):
                            yield unsent.select(["delivery_key"]).append_column(
                                "error", [repr(error)] * len(unsent)
                            )
                        return

    return lambda df: df.mapInArrow(send_partition, "delivery_key string, error string")


def build_delivery_records(run: Run, outbox: Table) -> DataFrame:
    """Convert a run's outbox to the `RECEIPTS` schema: a JSON `payload`, delivery key and destination per row.

    The key is a hash of the run, outbox, duplicate index and payload, so it is independent of file layout.
    Duplicate rows are separate messages and get distinct keys.
    """
    (destination_col,) = outbox.split_by
    envelope = {
        "source_run": F.lit(run.run_id),
        "outbox": F.lit(outbox.name),
        "destination": F.col(destination_col),
        "payload": F.to_json(F.struct(*outbox.columns), {"ignoreNullFields": "false"}),
    }
    delivery_key = F.expr(
        "sha2(concat_ws('/', source_run, outbox, copy, payload), 256)"
    )
    numbered = repeat_rows(count_copies(run.read(outbox)))
    return RECEIPTS.conform(
        numbered.withColumns(envelope).withColumn("delivery_key", delivery_key)
    )


def deliver(store: RunStore, endpoints: Mapping[str, Endpoint]) -> DataFrame:
    """Deliver every published row that has no receipt yet, and return all receipts. Runs no upstream jobs.

    `endpoints` maps "messages", "contracts" and "bureau" to their endpoints; omitted outboxes stay pending.
    Outboxes are delivered concurrently, each in the order its runs were published.
    """
    unknown_outboxes = set(endpoints) - {outbox.name for outbox in OUTBOXES}
    if unknown_outboxes:
        raise ValueError(
            f"there is no outbox named {', '.join(sorted(unknown_outboxes))}"
        )
    runs = store.runs()

    def deliver_outbox(outbox: Table) -> None:
        for run in runs:
            if run.parts(outbox):
                _deliver_pending_rows(run, outbox, endpoints[outbox.name])

    run_concurrently(
        store.spark,
        [
            partial(deliver_outbox, outbox)
            for outbox in OUTBOXES
            if outbox.name in endpoints
        ],
    )
    return store.read(RECEIPTS)


def _deliver_pending_rows(run: Run, outbox: Table, endpoint: Endpoint) -> None:
    """Send the rows that have no receipt. A partial delivery publishes its receipts as a `.part-<n>` run."""
    store = run.store
    receipt_run_id = f"delivered-{outbox.name}-{run.run_id}"
    if store.run(receipt_run_id).published:
        return
    partial_runs = [
        prior_run
        for prior_run in store.runs()
        if prior_run.run_id.startswith(f"{receipt_run_id}.part-")
    ]
    pending = materialize(
        build_delivery_records(run, outbox).join(
            store.read(RECEIPTS, partial_runs), "delivery_key", "anti"
        )
    )
    failed = endpoint(pending)
    if failed is not None and (
        first_failure := (failed := materialize(failed)).first()
    ):
        store.publish(
            f"{receipt_run_id}.part-{len(partial_runs)}",
            {RECEIPTS: pending.join(failed, "delivery_key", "anti")},
        )
        raise DeliveryError(
            f"{failed.count()} {outbox.name} rows of run {run.run_id} wait: {first_failure.error}"
        )
    store.publish(receipt_run_id, {RECEIPTS: pending})


def build_folder_endpoints(base_dir: str) -> dict[str, Endpoint]:
    """Create a `folder_endpoint` for each outbox under `base_dir`."""
    return {
        outbox.name: folder_endpoint(f"{base_dir}/{outbox.name}") for outbox in OUTBOXES
    }


def build_default_endpoints(store: RunStore) -> dict[str, Endpoint]:
    return build_folder_endpoints(f"{store.folder.path}/delivered")


def deliver_outboxes(
    spark: SparkSession,
    source: Source,
    *,
    endpoints: Mapping[str, Endpoint] | None = None,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run pending support commands and deliver all outboxes, returning one receipt per row.

    If `endpoints` is omitted, rows are written to folders under `<out_dir>/delivered`.
    """
    tables = open_tables(spark, source, check=[COMMANDS, WORKLIST, *STAGED_TABLES])
    store = RunStore(spark, out_dir)
    if not get_pending_commands(tables.stored(COMMANDS), store).isEmpty():
        dispatch_new_commands(tables, tables.stored(COMMANDS), store.run(run_id))
    return deliver(
        store, build_default_endpoints(store) if endpoints is None else endpoints
    )


def deliver_sweep_requests(
    spark: SparkSession,
    source: Source,
    *,
    client: ClientFactory | None = None,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the daily sweeps, deliver the bureau outbox, and return each accepted request with its receipt.

    The run id defaults to `sweep-<date>`, so a rerun on the same date only completes the delivery. The sweeps use the
    retry timestamps published in `out_dir`. If `client` is omitted, requests are written under `<out_dir>/delivered`.
    """
    store = RunStore(spark, out_dir)
    tables = with_published_updates(open_tables(spark, source), store)
    run_sweeps(
        spark,
        tables,
        policy=policy,
        out_dir=store.folder.path,
        run_id=run_id or f"sweep-{policy.today}",
    )
    endpoint = (
        client_endpoint(client)
        if client
        else build_default_endpoints(store)[BUREAU_OUTBOX.name]
    )
    receipts = deliver(store, {BUREAU_OUTBOX.name: endpoint})
    accepted = receipts.withColumn("request", F.from_json("payload", BUREAU_OUTBOX.ddl))
    fields = (f"request.{name}" for name in (*BUREAU_PAYLOAD, "entity_id"))
    return accepted.select("delivery_key", "source_run", *fields)
