"""Skew-aware equi-joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.predicates import all_not_null
from unstick.sources.workspace import materialize, get_shuffle_partitions

PARTNERS_PER_TILE = 64


def lookup(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed on `keys`, to the lookup table `facts`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. When `facts` was
    just aggregated by the join keys, as it usually is, a plain join reuses that partitioning, and the hot
    key stays in one task. Null-safe equality partitions by different expressions than the aggregate, so
    the small side gets its own shuffle and skew join optimization applies. No join hint is used, so Spark
    can still broadcast `facts` when it is small enough.

    `how` is "left", "inner", "semi" or "anti". A null key matches nothing unless `nulls_match` is set.
    """
    if not nulls_match:
        facts = facts.filter(all_not_null(*keys))
    fact_keys = {key: f"_fact_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {fact_key}" for key, fact_key in fact_keys.items())
    )
    return rows.join(facts.withColumnsRenamed(fact_keys), join_condition, how).drop(
        *fact_keys.values()
    )


def many_to_many_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Run a salted inner `lookup` for keys that may be skewed on both sides. `right` must have no duplicate rows.

    Spark sizes and splits a join by its input, so it misses keys with small input but very large output.
    For such keys, `right` is salted into tiles, and `rows` is repartitioned and replicated once per tile.
    Each input row then produces at most about one tile of output. `right` is read up to three times.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {PARTNERS_PER_TILE}) AS _tiles")
    )
    hot_keys = (
        tile_counts if nulls_match else tile_counts.filter(all_not_null(*keys))
    ).filter("_tiles > 1")
    if hot_keys.isEmpty():
        return lookup(rows, right, keys, "inner", nulls_match)
    hot_keys = materialize(hot_keys)
    num_tiles_expr = "coalesce(_tiles, 1)"
    replicated = (
        lookup(rows, hot_keys, keys, nulls_match=nulls_match)
        .repartition(get_shuffle_partitions(rows))
        .selectExpr(
            *rows.columns, f"explode(sequence(0L, {num_tiles_expr} - 1)) AS _tile"
        )
    )
    salted = lookup(right, hot_keys, keys, nulls_match=nulls_match).selectExpr(
        *right.columns,
        f"pmod(xxhash64({', '.join(right.columns)}), {num_tiles_expr}) AS _tile",
    )
    return lookup(replicated, salted, [*keys, "_tile"], "inner", nulls_match).drop(
        "_tile"
    )
