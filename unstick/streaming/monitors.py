"""Streams that monitor bureau traffic and correct their tables when late data arrives.

`start` accepts any streaming DataFrame. `read` returns the stored table as of the latest batch, from any
session, even while the stream is running. The `stream_*` jobs backfill from an existing table and block until done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unstick import defaults
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_unanswered
from unstick.operators.joins import lookup
from unstick.operators.requests import filter_dated_requests
from unstick.sources.runs import Run, RunStore
from unstick.sources.schemas import ANSWERS, TRACKING, Table
from unstick.sources.tables import Source, open_tables
from unstick.streaming.live_table import LiveTable, keep_latest_by_key
from unstick.streaming.runner import BACKFILL_BATCHES, BatchRuns, backfill

_COUNTS = {"requests": "bigint", "unanswered": "bigint"}

REQUEST_RATES = Table(
    "request_rates",
    {"window_start": "timestamp_ntz", "subsystem_source": "string", **_COUNTS},
)
REQUEST_BURSTS = Table(
    "request_bursts",
    {
        "third_party_number": "string",
        "first_date": "timestamp_ntz",
        "last_date": "timestamp_ntz",
        **_COUNTS,
    },
)
ANSWER_TIMEOUTS = Table(
    "answer_timeouts",
    {
        "request_id": "bigint",
        "request_date": "timestamp_ntz",
        "deadline": "timestamp_ntz",
    },
)
ANSWER_SPANS = Table(
    "answer_spans",
    {
        "request_id": "bigint",
        "answer_day": "date",
        "earliest": "timestamp_ntz",
        "latest": "timestamp_ntz",
    },
)


def _get_min_timestamp_literal(df: DataFrame, timestamp_expr: str) -> Column:
    """Return the batch's minimum timestamp as a literal, so scans can use it for file skipping."""
    min_timestamp = df.selectExpr(f"CAST(min({timestamp_expr}) AS STRING)").first()[0]
    return F.lit(min_timestamp).cast("timestamp_ntz")


class RequestRates:
    """Counts total and unanswered requests per source subsystem, in 1-hour windows sliding every 15 minutes."""

    def __init__(self, store: RunStore):
        key_columns = ["window_start", "subsystem_source"]
        self._live = LiveTable(
            BatchRuns(store, "request-rates"),
            REQUEST_RATES,
            keep_latest_by_key(key_columns),
        )

    def start(self, tracking_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # The state store holds 96 windows per subsystem per day, regardless of request volume.
        counts_df = (
            tracking_df.groupBy(
                F.window("request_date", "1 hour", "15 minutes"), "subsystem_source"
            )
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_unanswered()).alias("unanswered"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return self._live.follow(counts_df, output_mode="update", every=every)

    def read(self) -> DataFrame:
        return self._live.read()


def stream_request_rates(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the request history into the table of sliding hourly counts per source subsystem."""
    tables = open_tables(spark, source, check=[TRACKING])
    store = RunStore(spark, out_dir)
    rates = RequestRates(store)
    rates.start(backfill(tables, TRACKING, store, batches)).awaitTermination()
    return rates.read()


class RequestBursts:
    """Sessionizes each tax number's requests into bursts, with at most 30 minutes between consecutive requests.

    The table stores bursts of every size, because a late row can extend a short burst or merge two.
    """

    _GAP = "30 minutes"

    def __init__(self, store: RunStore):
        key_columns = ["third_party_number", "first_date"]
        self._live = LiveTable(
            BatchRuns(store, "request-bursts"),
            REQUEST_BURSTS,
            keep_latest_by_key(key_columns),
        )

    def start(self, tracking_df: DataFrame, every: str | None = None) -> StreamingQuery:
        df = filter_dated_requests(tracking_df).select(
            "third_party_number", "request_date", is_unanswered().alias("failed")
        )
        return self._live.follow(df, self._changes, every=every)

    def read(self, min_requests: int = 3) -> DataFrame:
        return self._live.read().filter(F.col("requests") >= min_requests)

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # All rows in a gap-sized time bucket belong to one burst. Pre-aggregating them bounds the window partitions
        # below: even the placeholder tax number has at most 48 buckets and 48 stored bursts per day.
        buckets_df = batch_df.groupBy(
            "third_party_number", F.window("request_date", self._GAP)
        ).agg(
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
            F.count("*").alias("requests"),
            F.count_if("failed").alias("unanswered"),
            F.lit(True).alias("is_new"),
        )
        is_recent = F.col("last_date") >= _get_min_timestamp_literal(
            batch_df, "request_date"
        ) - F.expr(f"INTERVAL {self._GAP}")
        stored_df = self._live.rows_before(
            batch_id, batch_df.select("third_party_number"), is_recent
        )
        intervals_df = buckets_df.drop("window").unionByName(
            stored_df.withColumn("is_new", F.lit(False))
        )

        window_spec = Window.partitionBy("third_party_number").orderBy(
            "first_date", "is_new"
        )
        prev_max_end = F.max("last_date").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        burst_boundary = F.expr(
            f"if(first_date <= reach + INTERVAL {self._GAP}, NULL, first_date)"
        )
        burst_start = F.max(burst_boundary).over(
            window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        sessionized_df = intervals_df.withColumn("reach", prev_max_end).withColumn(
            "burst_start", burst_start
        )

        # Aggregate each interval into its burst. If a stored burst now starts earlier, also tombstone its old key.
        keys_expr = (
            "array_distinct(array(burst_start, if(is_new, burst_start, first_date)))"
        )
        return (
            sessionized_df.withColumn("first_date", F.explode(F.expr(keys_expr)))
            .groupBy("third_party_number", "first_date")
            .agg(
                F.max("last_date").alias("last_date"),
                F.sum("requests").alias("requests"),
                F.sum("unanswered").alias("unanswered"),
                F.expr("bool_or(first_date <> burst_start) AS deleted"),
                F.bool_or("is_new").alias("grew"),
            )
            .filter("deleted OR grew")
        )


def stream_request_bursts(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the request history into the bursts table and return bursts with at least three requests."""
    tables = open_tables(spark, source, check=[TRACKING])
    store = RunStore(spark, out_dir)
    bursts = RequestBursts(store)
    bursts.start(backfill(tables, TRACKING, store, batches)).awaitTermination()
    return bursts.read()


class AnswerTimeouts:
    """Detects requests not answered within 24 hours, given a request stream and an answer stream.

    The table stores every unanswered request with its deadline, and a late-arriving answer deletes the request it
    matches. Only the earliest and latest answer timestamps are stored per request ID and day. A request counts as
    answered if that day's latest answer is at or after it, or the next day's earliest is at or before its deadline.
    """

    def __init__(self, store: RunStore):
        self._batches = BatchRuns(store, "answer-timeouts")
        self._unmet = LiveTable(
            self._batches,
            ANSWER_TIMEOUTS,
            keep_latest_by_key(["request_id", "request_date"]),
        )
        self._spans = LiveTable(self._batches, ANSWER_SPANS, self._widest_spans)

    def start(
        self, tracking_df: DataFrame, answers: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        events_df = tracking_df.select("request_id", "request_date").unionByName(
            answers.select("request_id", "answered_at"), allowMissingColumns=True
        )
        return self._batches.start(
            events_df.filter(all_not_null("request_id")), self._save_batch, every=every
        )

    def read(self, policy: RetryPolicy) -> DataFrame:
        """Return unanswered requests whose deadline is at or before the policy's current time."""
        return self._unmet.read().filter(F.col("deadline") <= policy.clock())

    def _save_batch(self, events_df: DataFrame, run: Run, batch_id: int) -> None:
        keys_df = events_df.select("request_id")
        min_ts = _get_min_timestamp_literal(
            events_df, "coalesce(request_date, answered_at)"
        )
        new_spans_df = self._widest_spans(
            events_df.filter(all_not_null("answered_at")).selectExpr(
                "request_id",
                "to_date(answered_at) AS answer_day",
                "answered_at AS earliest",
                "answered_at AS latest",
            )
        )
        # Stored requests are already known not to match any stored answer, so older spans can be skipped.
        spans_df = self._spans.rows_before(
            batch_id, keys_df, F.col("answer_day") >= F.to_date(min_ts)
        ).union(new_spans_df)
        unanswered_df = self._unmet.rows_before(
            batch_id, keys_df, F.col("deadline") >= min_ts
        )

        request_columns = list(ANSWER_TIMEOUTS.columns)
        new_requests_df = events_df.filter(all_not_null("request_date")).selectExpr(
            "request_id",
            "request_date",
            "request_date + INTERVAL 24 HOURS AS deadline",
            "false AS stored",
        )
        requests_df = new_requests_df.union(
            unanswered_df.selectExpr(*request_columns, "true")
        )
        candidate_days = F.explode(
            F.array(F.to_date("request_date"), F.to_date("deadline"))
        )
        status_df = (
            lookup(
                requests_df.withColumn("answer_day", candidate_days),
                spans_df,
                ["request_id", "answer_day"],
            )
            .groupBy(*request_columns)
            .agg(
                F.expr(
                    "count_if(latest >= request_date AND earliest <= deadline) > 0 AS met"
                ),
                F.bool_or("stored").alias("stored"),
            )
        )
        changes_df = status_df.filter(
            "(met AND stored) OR NOT (met OR stored)"
        ).withColumnRenamed("met", "deleted")
        run.write(
            {
                **self._unmet.updated(batch_id, changes_df),
                **self._spans.updated(batch_id, new_spans_df),
            }
        )

    @staticmethod
    def _widest_spans(spans_df: DataFrame) -> DataFrame:
        return spans_df.groupBy("request_id", "answer_day").agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
        )


def stream_answer_timeouts(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream requests and answers together and return the requests that timed out after 24 hours."""
    tables = open_tables(spark, source, check=[TRACKING, ANSWERS])
    store = RunStore(spark, out_dir)
    timeouts = AnswerTimeouts(store)
    tracking_df, answers_df = (
        backfill(tables, table, store, batches) for table in (TRACKING, ANSWERS)
    )
    timeouts.start(tracking_df, answers_df).awaitTermination()
    return timeouts.read(policy)
