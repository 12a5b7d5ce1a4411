"""Select the latest requests for each tax number.

The latest date is always computed over all rows of a tax number, before filtering on type, sender or answer
status. A newer answered request therefore supersedes an older unanswered one. All operators aggregate before
the shuffle, so the placeholder tax number does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_answered, is_unanswered
from unstick.operators.joins import lookup

NUMBER_AND_DATE = ("third_party_number", "request_date")


def filter_dated_requests(tracking: DataFrame) -> DataFrame:
    """Keep rows with a non-null tax number and request date."""
    return tracking.filter(all_not_null(*NUMBER_AND_DATE))


def get_latest_requests(tracking: DataFrame) -> DataFrame:
    """Return all rows at each tax number's latest request date, including ties and duplicates."""
    dated_requests = filter_dated_requests(tracking)
    latest_dates = dated_requests.groupBy("third_party_number").agg(
        F.max("request_date").alias("request_date")
    )
    return lookup(dated_requests, latest_dates, NUMBER_AND_DATE, "semi")


def get_latest_request_dates(tracking: DataFrame) -> DataFrame:
    """Return each tax number's latest `request_date` and whether any row at that date is `answered`."""
    latest_date = F.max("request_date")
    latest_answered_date = F.max(F.when(is_answered(), F.col("request_date")))
    return (
        filter_dated_requests(tracking)
        .groupBy("third_party_number")
        .agg(
            latest_date.alias("request_date"),
            latest_date.eqNullSafe(latest_answered_date).alias("answered"),
        )
    )


def get_waiting_requests(tracking: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Aggregate unanswered requests by tax number and type, at the number's latest date in the lookback window.

    `unanswered_rows` counts those requests, as the backlog gate does. `open_rows` counts the ones whose
    sender is covered by the sweeps, and `request_id`, the highest id among these, is the request to resend.
    """
    number_type = F.col("third_party_type")
    waiting_type = F.when(
        is_unanswered() & number_type.isin(*codes.TAX_ID_TYPE_CODES), number_type
    )
    is_covered = policy.covers("subsystem_source")
    counts_by_date = (
        filter_dated_requests(tracking)
        .filter(policy.in_lookback("request_date"))
        .groupBy(*NUMBER_AND_DATE, waiting_type.alias("third_party_type"))
        .agg(
            F.count("*").alias("unanswered_rows"),
            F.count_if(is_covered).alias("open_rows"),
            F.max(F.when(is_covered, F.col("request_id"))).alias("request_id"),
        )
    )
    return filter_latest_by_rank(counts_by_date).filter(
        all_not_null("third_party_type")
    )


def filter_latest_by_rank(df: DataFrame) -> DataFrame:
    """Single-shuffle variant of `get_latest_requests`, for tables with few rows per tax number and date.

    Spark also applies the rank limit before the shuffle, so each task emits only its own latest rows
    for a tax number, regardless of how many dates that number has.
    """
    latest_first = Window.partitionBy("third_party_number").orderBy(
        F.desc("request_date")
    )
    return (
        df.withColumn("_age", F.rank().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_open_requests(waiting_requests: DataFrame) -> DataFrame:
    """Keep the waiting requests that a sweep may resend."""
    return waiting_requests.filter("open_rows > 0")
