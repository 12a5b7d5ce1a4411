"""Streams that maintain a sweep's input tables: the latest request per tax number and the pending customers.

`start` accepts any streaming DataFrame. `read` returns the stored table as of the latest batch, from any
session, even while the stream is running. The `stream_*` jobs backfill from an existing table and block until done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unstick import defaults
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import is_pending_change
from unstick.operators.feed import CHANGE_ORDER, get_latest_changes
from unstick.operators.requests import (
    NUMBER_AND_DATE,
    filter_latest_by_rank,
    filter_dated_requests,
)
from unstick.sources.runs import RunStore
from unstick.sources.schemas import FEED, REGISTRATION_KEY, TRACKING, Table
from unstick.sources.tables import Source, open_tables
from unstick.streaming.live_table import LiveTable, keep_latest_by_key
from unstick.streaming.runner import BACKFILL_BATCHES, BatchRuns, backfill

REQUEST_STATE = Table(
    "request_state",
    {
        "third_party_number": "string",
        "request_date": "timestamp_ntz",
        "tied_rows": "bigint",
        "resendable": "boolean",
        "request_id": "bigint",
    },
)
PENDING_CUSTOMERS = Table(
    "pending_customers",
    {
        name: FEED.columns[name]
        for name in (
            *REGISTRATION_KEY,
            "cnpj",
            "tipo_inscr",
            "request_id",
            *CHANGE_ORDER,
        )
    },
)


class RequestState:
    """Tracks each tax number's latest request date, the row count at that date, and the request a sweep would resend.

    Partial aggregates of the history can be merged into the full aggregate. Each batch therefore writes its
    own partial aggregate without reading the table, and the Spark query is stateless.
    """

    def __init__(self, store: RunStore, policy: RetryPolicy = defaults.POLICY):
        self._live = LiveTable(
            BatchRuns(store, "request-state"), REQUEST_STATE, self._keep_newest
        )
        self._policy = policy

    def start(self, tracking_df: DataFrame, every: str | None = None) -> StreamingQuery:
        is_resendable = self._policy.resendable().eqNullSafe(True)
        summaries_df = filter_dated_requests(tracking_df).select(
            *NUMBER_AND_DATE,
            F.lit(1).alias("tied_rows"),
            is_resendable.alias("resendable"),
            F.when(is_resendable, F.col("request_id")).alias("request_id"),
        )
        return self._live.follow(
            summaries_df, lambda batch_df, _: self._keep_newest(batch_df), every=every
        )

    def read(self) -> DataFrame:
        return self._live.read()

    @staticmethod
    def _keep_newest(summaries_df: DataFrame) -> DataFrame:
        aggregated_df = summaries_df.groupBy(*NUMBER_AND_DATE).agg(
            F.sum("tied_rows").alias("tied_rows"),
            F.bool_or("resendable").alias("resendable"),
            F.max("request_id").alias("request_id"),
        )
        return filter_latest_by_rank(aggregated_df)


def stream_request_state(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the request history into a table of the latest request per tax number."""
    tables = open_tables(spark, source, check=[TRACKING])
    store = RunStore(spark, out_dir)
    state = RequestState(store)
    state.start(backfill(tables, TRACKING, store, batches)).awaitTermination()
    return state.read()


class PendingCustomers:
    """Tracks the customer registrations that are pending as of their latest change.

    Spark's state store retains the latest change for every registration, including deletes, so an older change
    that arrives late cannot restore a removed registration. The table stores only pending registrations.
    """

    def __init__(self, store: RunStore):
        batch_runs = BatchRuns(store, "pending-customers")
        self._live = LiveTable(
            batch_runs, PENDING_CUSTOMERS, keep_latest_by_key(REGISTRATION_KEY)
        )

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        changes_df = get_latest_changes(feed_df).withColumn(
            "deleted", ~is_pending_change()
        )
        return self._live.follow(changes_df, output_mode="update", every=every)

    def read(self) -> DataFrame:
        return self._live.read()


def stream_pending_customers(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the customer change feed into an initially empty table of pending customers."""
    tables = open_tables(spark, source, check=[FEED])
    store = RunStore(spark, out_dir)
    pending_customers = PendingCustomers(store)
    pending_customers.start(backfill(tables, FEED, store, batches)).awaitTermination()
    return pending_customers.read()
