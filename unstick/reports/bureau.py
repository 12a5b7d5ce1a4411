"""Reports on the bureau's answer rates, outstanding requests and outages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import codes
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_answered, is_unanswered
from unstick.functions.times import day, explode_date_range, truncate_to_hour
from unstick.operators.joins import lookup
from unstick.operators.ordered import GroupedAggregates, after, with_running
from unstick.operators.requests import NUMBER_AND_DATE, filter_dated_requests
from unstick.sources.schemas import ANSWERS, TRACKING
from unstick.sources.tables import Source, create_single_row_df, open_tables
from unstick.sources.workspace import materialize


def daily_answer_rates(
    spark: SparkSession, source: Source, *, lookback_days: int = codes.LOOKBACK_DAYS
) -> DataFrame:
    """Compute each sender's daily answer rate and its rolling rate over the lookback window."""
    # The window runs over daily aggregates, so each sender's partition has at most one row per day.
    lookback_window = (
        Window.partitionBy("subsystem_source")
        .orderBy(F.unix_date("request_day"))
        .rangeBetween(-lookback_days, Window.currentRow)
    )
    return (
        open_tables(spark, source)
        .read(TRACKING)
        .filter(all_not_null("request_date"))
        .groupBy("subsystem_source", F.to_date("request_date").alias("request_day"))
        .agg(
            F.count("*").alias("requests"), F.count_if(is_answered()).alias("answered")
        )
        .withColumn("answer_rate", F.expr("answered / requests"))
        .withColumn(
            "lookback_rate",
            F.sum("answered").over(lookback_window)
            / F.sum("requests").over(lookback_window),
        )
    )


def daily_outstanding_requests(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.REPORT_START,
    policy: RetryPolicy = defaults.POLICY,
) -> DataFrame:
    """Count sent, closed, outstanding and expired requests for each day up to today.

    Each request id is sent at its earliest request date and closed by the first answer at or after that time.
    Until closed, it is outstanding within the lookback window and expired beyond it.
    """
    tables = open_tables(spark, source)
    requests = (
        tables.read(TRACKING)
        .filter(all_not_null("request_id", "request_date"))
        .groupBy("request_id")
        .agg(F.min("request_date").alias("sent_at"))
    )
    closed_requests = (
        lookup(tables.read(ANSWERS), requests, ["request_id"], "inner")
        .filter("answered_at >= sent_at")
        .groupBy("request_id", "sent_at")
        .agg(F.min("answered_at").alias("closed_at"))
    )
    # Pre-aggregate by send day and event (open or close) day, so only one row per pair of days is exploded
    # across the later report days. The all-zero row ensures that days with no activity still appear.
    daily_deltas = (
        requests.selectExpr(
            "sent_at", "sent_at AS moved_at", "1 AS sent", "0 AS closed"
        )
        .union(closed_requests.selectExpr("sent_at", "closed_at", "0", "1"))
        .groupBy(
            F.to_date("sent_at").alias("sent_day"),
            F.to_date("moved_at").alias("moved_day"),
        )
        .agg(F.sum("sent").alias("sent"), F.sum("closed").alias("closed"))
        .union(
            create_single_row_df(spark, sent_day=None, moved_day=None, sent=0, closed=0)
        )
    )
    in_lookback = f"datediff(report_day, sent_day) <= {policy.lookback_days}"
    return (
        daily_deltas.withColumn(
            "report_day",
            explode_date_range(
                F.greatest("moved_day", day(first_day)), day(policy.today)
            ),
        )
        .groupBy("report_day")
        .agg(
            F.expr("sum(if(moved_day = report_day, sent, 0)) AS sent"),
            F.expr("sum(if(moved_day = report_day, closed, 0)) AS closed"),
            F.expr(f"sum(if({in_lookback}, sent - closed, 0)) AS outstanding"),
            F.expr(f"sum(if({in_lookback}, 0, sent - closed)) AS expired"),
        )
    )


def _unanswered_runs(tracking: DataFrame) -> DataFrame:
    """Split each tax number's attempts into streaks, starting a new one after every answered attempt.

    `failures` counts the consecutive unanswered attempts; `resolved_date` is the date of the answered one, if any.
    Requests with the same tax number and timestamp form one attempt, which is answered if any of them is.
    """
    answered_date = F.expr("if(answered, request_date, NULL)")
    failed_date = F.expr("if(answered, NULL, request_date)")
    streak_aggregates = GroupedAggregates(
        by={"resolved_date": F.coalesce(answered_date, "next_answer")},
        of={
            "first_date": (F.min, failed_date),
            "last_date": (F.max, failed_date),
            "failures": (F.sum, F.expr("if(answered, 0, 1)")),
        },
    )
    return with_running(
        filter_dated_requests(tracking).select(
            *NUMBER_AND_DATE, is_answered().alias("answered")
        ),
        ["third_party_number"],
        ["request_date"],
        collapse=lambda df: df.groupBy(*NUMBER_AND_DATE).agg(
            F.bool_or("answered").alias("answered")
        ),
        totals=streak_aggregates,
        next_answer=after(F.min, answered_date),
    )


def unanswered_streaks(
    spark: SparkSession, source: Source, *, min_attempts: int = 3
) -> DataFrame:
    """Return streaks of at least `min_attempts` unanswered attempts per tax number, with any resolution date."""
    return (
        _unanswered_runs(open_tables(spark, source).read(TRACKING))
        .filter(F.col("failures") >= min_attempts)
        .selectExpr(
            "third_party_number",
            "first_date",
            "last_date",
            "failures AS attempts",
            "resolved_date",
        )
    )


def resend_success_by_attempt(
    spark: SparkSession, source: Source, *, pool_from: int = 7
) -> DataFrame:
    """Compute the answer rate by number of consecutive prior failures, with one bucket for `pool_from` or more."""
    # A streak of k failures has one attempt for each prior-failure count below k, plus one at k if it was resolved.
    return (
        _unanswered_runs(open_tables(spark, source).read(TRACKING))
        .selectExpr(
            "failures",
            "CAST(resolved_date IS NOT NULL AS INT) AS resolved",
            f"CAST(least(failures, {pool_from}) AS INT) AS top",
        )
        .withColumn("failures_before", F.expr("explode(sequence(0, top))"))
        .groupBy("failures_before")
        .agg(
            F.expr(
                "sum(if(failures_before < top, 1, failures - top + resolved)) AS attempts"
            ),
            F.expr("sum(if(failures_before < top, 0, resolved)) AS answered"),
        )
        .filter("attempts > 0")
        .withColumn("answer_rate", F.expr("answered / attempts"))
    )


def top_unanswered_numbers(
    spark: SparkSession, source: Source, *, places: int = 20
) -> DataFrame:
    """Return the tax numbers with the most unanswered requests for each sender."""
    # Spark turns the rank filter into a top-k before the shuffle, so even the largest sender's partition stays small.
    rank_window = Window.partitionBy("subsystem_source").orderBy(
        F.desc("unanswered"), "third_party_number"
    )
    return (
        open_tables(spark, source)
        .read(TRACKING)
        .filter(all_not_null("third_party_number") & is_unanswered())
        .groupBy("subsystem_source", "third_party_number")
        .agg(
            F.count("*").alias("unanswered"),
            F.max("request_date").alias("last_request_date"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "subsystem_source",
            "place",
            "third_party_number",
            "unanswered",
            "last_request_date",
        )
    )


def bureau_outages(
    spark: SparkSession,
    source: Source,
    *,
    min_requests: int = 5,
    min_unanswered_share: float = 0.75,
) -> DataFrame:
    """Find runs of consecutive clock hours with a high unanswered rate, and count the affected tax numbers."""
    requests = (
        open_tables(spark, source)
        .read(TRACKING)
        .filter(all_not_null("request_date"))
        .select(
            truncate_to_hour("request_date").alias("hour"),
            "third_party_number",
            is_unanswered().alias("failed"),
        )
    )
    # The session window runs over hourly aggregates, so its input is at most 8,784 rows per year.
    outages = (
        requests.groupBy("hour")
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("unanswered"))
        .filter(
            f"requests >= {min_requests} AND unanswered >= requests * {min_unanswered_share}"
        )
        .groupBy(F.session_window("hour", "1 hour").alias("outage"))
        .agg(
            F.sum("requests").alias("requests"), F.sum("unanswered").alias("unanswered")
        )
        .selectExpr(
            "outage.start AS started_at",
            "outage.end AS ended_at",
            "requests",
            "unanswered",
        )
    )
    outage_hours = outages.selectExpr(
        "*",
        "explode(sequence(0L, (ended_at - started_at) DIV INTERVAL 1 HOUR - 1)) AS hours_in",
    ).selectExpr(*outages.columns, "started_at + hours_in * INTERVAL 1 HOUR AS hour")
    return (
        lookup(requests.filter("failed"), materialize(outage_hours), ["hour"], "inner")
        .groupBy(*outages.columns)
        .agg(F.count_distinct("third_party_number").alias("numbers"))
    )
