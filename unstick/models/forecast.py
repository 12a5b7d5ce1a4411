"""Forecast the daily number of unanswered requests, to size the sweep cap."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import codes
from unstick.functions.predicates import is_unanswered
from unstick.functions.times import day, explode_date_range
from unstick.sources.schemas import TRACKING
from unstick.sources.tables import Source, open_tables
from unstick.sources.workspace import materialize


def forecast_unanswered_requests(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = defaults.TRAIN_BEFORE,
    days: int = 7,
) -> DataFrame:
    """Return forecast and actual unanswered request counts per type and day, starting at `first_day`.

    The forecast multiplies day-of-week seasonality by a linear trend, fitted on all days before `first_day`.
    Both are estimated with medians, because outages cause spikes that would skew a mean.
    """
    counts = _daily_counts(
        open_tables(spark, source).read(TRACKING),
        first_day,
        first_day + timedelta(days=days - 1),
    )

    # These windows operate on aggregated data: one row per type and day.
    type_window = Window.partitionBy("third_party_type")
    weekday_window = Window.partitionBy("third_party_type", F.dayofweek("request_day"))
    offset, level = F.col("offset"), F.col("level")
    # Treat days before a type's first unanswered request as missing history, not as zero counts.
    history_started = offset >= F.min(F.when(F.col("actual") > 0, offset)).over(
        type_window
    )
    deseasonalized = (
        counts.withColumn("offset", F.datediff("request_day", day(first_day)))
        .withColumn("seen", F.when(history_started & (offset < 0), F.col("actual")))
        .withColumn("profile", F.median("seen").over(weekday_window))
        .withColumn("level", F.try_divide("seen", "profile"))
        .withColumn("known_offset", F.when(level.isNotNull(), offset))
        .withColumn(
            "is_late",
            F.col("known_offset") >= F.median("known_offset").over(type_window),
        )
    )

    # Fit the trend line through the median points of the first and second halves of the history.
    early_offset, early_level, late_offset, late_level = (
        F.median(F.when(in_half, value)).over(type_window)
        for in_half in (~F.col("is_late"), F.col("is_late"))
        for value in (offset, level)
    )
    slope = F.zeroifnull(
        F.try_divide(late_level - early_level, late_offset - early_offset)
    )
    forecast = F.greatest(
        F.col("profile") * (late_level + slope * (offset - late_offset)), F.lit(0.0)
    )
    return (
        deseasonalized.withColumn("forecast", forecast)
        .filter(offset >= 0)
        .select("third_party_type", "request_day", "actual", "forecast")
    )


def _daily_counts(tracking: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count unanswered requests per type and day as `actual`, zero-filled from the earliest day through `last_day`."""
    counts = materialize(
        tracking.filter(
            F.col("third_party_type").isin(*codes.TAX_ID_TYPE_CODES) & is_unanswered()
        )
        .selectExpr("third_party_type", "to_date(request_date) AS request_day")
        .filter(F.col("request_day") <= day(last_day))
        .groupBy("third_party_type", "request_day")
        .agg(F.count("*").alias("actual"))
    )
    date_spine = (
        counts.agg(F.least(F.min("request_day"), day(first_day)).alias("start"))
        .withColumn("third_party_type", F.explode(F.lit(list(codes.TAX_ID_TYPE_CODES))))
        .select(
            "third_party_type",
            explode_date_range(F.col("start"), day(last_day)),
            F.lit(0),
        )
    )
    return (
        counts.union(date_spine)
        .groupBy("third_party_type", "request_day")
        .agg(F.sum("actual").alias("actual"))
    )
