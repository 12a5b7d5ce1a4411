"""Fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The smallest share that Spark's frequent-items sketch can be sized for.
MIN_SUPPORTED_SHARE = 1 / 50_000

_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a grouping key for partially merging sketches, so no single task has to merge them all."""
    return F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group")


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that account for at least `min_share` of a column's non-null rows.

    Returns each `value`, its approximate row count (`estimate`) and the non-null row count (`total`).
    The sketch is sized for an error below a quarter of `min_share`. A threshold of three quarters of `min_share`
    therefore gives no false negatives, and excludes every value below half of `min_share`.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_SUPPORTED_SHARE} and 1")
    max_items_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(merge_group())
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so that an empty input, which has no sketch to combine, produces no rows.
        .groupBy(F.lit(True))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total",
        )
        .filter(F.col("estimate") >= F.col("total") * (0.75 * min_share))
    )
