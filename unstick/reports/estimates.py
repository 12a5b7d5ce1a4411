"""Approximate reports using mergeable sketches, which shuffle fixed-size state per task, not every tax number."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.predicates import all_not_null, is_unanswered
from unstick.functions.times import seconds_between
from unstick.operators.answers import with_subsequent_answers
from unstick.operators.sketches import find_frequent_values, merge_group
from unstick.sources.schemas import ANSWERS, CUSTOMERS, ESTABLISHMENTS, TRACKING
from unstick.sources.tables import Source, open_tables

# A theta sketch of 2^15 entries is exact up to that many distinct values; above that, its standard error is 0.55%.
_LOG_ENTRIES = 15


def approx_lookback_numbers(
    spark: SparkSession, source: Source, *, lookback_days: int = codes.LOOKBACK_DAYS
) -> DataFrame:
    """Count the unanswered requests in each day's lookback window and estimate their distinct tax numbers."""
    daily_sketches = (
        open_tables(spark, source)
        .read(TRACKING)
        .filter(all_not_null("third_party_number", "request_date") & is_unanswered())
        .groupBy(F.to_date("request_date").alias("sent_day"), merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("third_party_number", _LOG_ENTRIES).alias("sketch"),
        )
        .groupBy("sent_day")
        .agg(
            F.sum("rows").alias("rows"),
            F.theta_union_agg("sketch", _LOG_ENTRIES).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*",
            f"explode(sequence(sent_day, sent_day + {lookback_days})) AS request_day",
        )
        .groupBy("request_day")
        .agg(
            F.sum("rows").alias("unanswered"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _LOG_ENTRIES)).alias(
                "numbers"
            ),
            F.max("sent_day").alias("last_sent_day"),
        )
        .filter("last_sent_day = request_day")
        .drop("last_sent_day")
    )


def approx_answer_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each sender's p50, p90 and p99 latency from request to first answer, in seconds."""
    tables = open_tables(spark, source)
    requests = tables.read(TRACKING).select(
        "request_id", "request_date", "subsystem_source"
    )
    latency = seconds_between("request_date", "first_answered_at").cast("double")
    return (
        with_subsequent_answers(requests, tables.read(ANSWERS))
        .filter(all_not_null("first_answered_at"))
        .groupBy("subsystem_source")
        .agg(
            F.count("*").alias("answered"),
            F.percentile_approx(latency, [0.5, 0.9, 0.99], 1000).alias("at"),
        )
        .selectExpr(
            "subsystem_source",
            "answered",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def approx_heavy_numbers(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Return tax numbers that account for roughly `min_share` or more of the tracking rows, with estimated counts."""
    heavy_hitters = find_frequent_values(
        open_tables(spark, source).read(TRACKING), "third_party_number", min_share
    )
    return heavy_hitters.toDF("third_party_number", "requests", "total_requests")


def approx_number_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the union and intersection size for each pair of tax number sets.

    The sets come from pending customers, pending establishments and unanswered requests.
    """
    tables = open_tables(spark, source)
    number_sets = {
        "customers": tables.pending(CUSTOMERS).select("cnpj"),
        "establishments": tables.pending(ESTABLISHMENTS).select("cnpj"),
        "unanswered": tables.read(TRACKING)
        .filter(is_unanswered())
        .select("third_party_number"),
    }
    tax_numbers, *other_dfs = (df.toDF(name) for name, df in number_sets.items())
    for other_df in other_dfs:
        tax_numbers = tax_numbers.unionByName(other_df, allowMissingColumns=True)

    def estimate_overlap(set_a: str, set_b: str) -> Column:
        union_size = F.theta_sketch_estimate(F.theta_union(set_a, set_b, _LOG_ENTRIES))
        intersection_size = F.least(
            F.theta_sketch_estimate(F.theta_intersection(set_a, set_b)), union_size
        )
        return F.struct(
            F.lit(set_a).alias("set_a"),
            F.lit(set_b).alias("set_b"),
            union_size.alias("in_either"),
            intersection_size.alias("in_both"),
        )

    return (
        tax_numbers.groupBy(merge_group())
        .agg(
            *(
                F.theta_sketch_agg(name, _LOG_ENTRIES).alias(name)
                for name in number_sets
            )
        )
        .agg(
            *(F.theta_union_agg(name, _LOG_ENTRIES).alias(name) for name in number_sets)
        )
        .select(
            F.inline(
                F.array(
                    *(estimate_overlap(*pair) for pair in combinations(number_sets, 2))
                )
            )
        )
    )
