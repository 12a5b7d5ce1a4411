"""Compute pairwise set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.operators.joins import lookup


def count_shared_elements(
    members: DataFrame, owner: str, element_key: Sequence[str], tile_size: int = 500
) -> DataFrame:
    """Return (`owner_a`, `owner_b`, `shared`) for each pair of owners sharing an element, with `owner_a` < `owner_b`.

    `members` has one row per owner and element, without nulls, and is read three times. Its other columns
    must depend only on the owner, and are returned with the suffixes `_a` and `_b`.

    Every pair must be generated, but two optimizations limit redundant work and the output per task:
    - Elements with the same owners, such as a list filed under many cases, are paired once and weighted.
    - The owners of a hot element are hashed into tiles, and each pair of tiles gets its own join key.
    """
    # Two order-independent 64-bit digests identify an owner set without collecting it.
    owner_sets = members.groupBy(*element_key).agg(
        F.count("*").alias("owners"),
        F.expr(f"bit_xor(xxhash64(1, {owner})) AS first_digest"),
        F.expr(f"bit_xor(xxhash64(2, {owner})) AS second_digest"),
    )
    representatives = (
        owner_sets.filter("owners > 1")
        .groupBy("owners", "first_digest", "second_digest")
        .agg(
            F.min(F.struct(*element_key)).alias("element"), F.count("*").alias("weight")
        )
        .selectExpr("element.*", "weight", f"ceil(owners / {tile_size}) AS tiles")
    )
    tiled = lookup(members, representatives, element_key, "inner").selectExpr(
        "*",
        f"pmod(xxhash64({owner}), tiles) AS own_tile",
        "explode(sequence(0L, tiles - 1)) AS other_tile",
    )
    owner_columns = [column for column in members.columns if column not in element_key]

    def build_join_side(own_suffix: str, other_suffix: str) -> DataFrame:
        renamed = (f"{column} AS {column}_{own_suffix}" for column in owner_columns)
        return tiled.selectExpr(
            *element_key,
            "weight",
            f"own_tile AS tile_{own_suffix}",
            f"other_tile AS tile_{other_suffix}",
            *renamed,
        )

    return (
        build_join_side("a", "b")
        .hint("merge")
        .join(build_join_side("b", "a"), [*element_key, "weight", "tile_a", "tile_b"])
        .filter(f"{owner}_a < {owner}_b")
        .groupBy(*(f"{column}_{suffix}" for column in owner_columns for suffix in "ab"))
        .agg(F.sum("weight").alias("shared"))
    )
