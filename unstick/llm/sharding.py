"""Sharding by weighted rendezvous hashing, with contiguous, deterministic row numbering within each shard."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unstick.llm.columns import row_hash, hash_uniform
from unstick.operators.ordered import repeat_rows, with_row_offsets
from unstick.sources.workspace import materialize, get_shuffle_partitions

ShardSpec = int | Sequence[float]

_CELLS_PER_PARTITION = 8


def rendezvous_shard(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the 0-based shard id for a key. `shards` is either the shard count or one weight per shard.

    Each shard gets an exponentially distributed score from the hash of the key and shard id, with its weight as the
    rate, and the lowest score is selected. Keys are therefore distributed in proportion to the weights. Adding a
    shard moves keys only into it, and setting a weight to zero moves only that shard's keys. Keys are hashed as
    strings, so changing the integer type does not affect assignments. All null keys go to the same shard.
    """
    active_shards_sql = ", ".join(
        f"({shard} AS shard, {weight!r}D AS weight)"
        for shard, weight in enumerate(_resolve_shard_weights(shards))
        if weight
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            score = (
                -F.log(hash_uniform(key_hash, candidate["shard"])) / candidate["weight"]
            )
            return F.struct(score.alias("wait"), candidate["shard"].alias("shard"))

        return F.array_min(
            F.transform(F.expr(f"array({active_shards_sql})"), score_shard)
        )["shard"]

    # Wrap the key hash in a single-element array so it is evaluated once rather than once per shard.
    return F.transform(
        F.array(F.xxhash64(F.lit(seed), key.cast("string"))), select_shard
    )[0]


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    seed: int = 0,
    task_rows: int = 100_000,
) -> DataFrame:
    """Add `shard`, using `rendezvous_shard`, and `slot`, a 0-based row number within the shard in pseudorandom order.

    To avoid processing a whole shard in one task, each shard is split into cells by hash range. Cells are numbered
    independently and offset by their cumulative sizes, so the rows are shuffled once. A cell skewed by a hot key is
    split further if it exceeds both `task_rows` and the average number of rows per partition.

    Rows with an equal or null key share a shard, and duplicate rows get distinct slots. The result does not depend
    on the input partitioning. Null, empty and long texts pass through unchanged. Empty input gives empty output.
    """
    num_partitions = get_shuffle_partitions(df)
    cells_per_shard = math.ceil(
        _CELLS_PER_PARTITION * num_partitions / len(_resolve_shard_weights(shards))
    )
    sharded_df = df.withColumn("shard", rendezvous_shard(F.col(key), shards, seed))
    sort_key = hash_uniform(F.lit("slot"), F.lit(seed), F.col(key).cast("string"))
    payload_df = sharded_df.drop("slot")
    bucketed_df = payload_df.select(
        (F.col("shard") * cells_per_shard + F.floor(sort_key * cells_per_shard)).alias(
            "cell"
        ),
        sort_key.alias("draw"),
        row_hash(payload_df).alias("tie"),
        F.struct("*").alias("row"),
    )

    shard_window = Window.partitionBy(F.expr(f"cell DIV {cells_per_shard}")).orderBy(
        "cell"
    )
    sizes_df = bucketed_df.groupBy("cell").agg(F.count("*").alias("size"))
    # The settings bound the number of cells regardless of data size, so they are safe to collect and broadcast.
    offsets_df = materialize(
        sizes_df.withColumn("offset", F.sum("size").over(shard_window) - F.col("size"))
    )
    cell_sizes = offsets_df.select("cell", "size").collect()
    skew_threshold = max(
        task_rows, sum(size for _, size in cell_sizes) / num_partitions
    )
    ranked_df = _rank_within_cells(
        bucketed_df,
        crowded=[cell for cell, size in cell_sizes if size > skew_threshold],
    )
    return ranked_df.join(F.broadcast(offsets_df), "cell", "left").selectExpr(
        "row.*", "offset + position AS slot"
    )


def _rank_within_cells(df: DataFrame, crowded: list[int]) -> DataFrame:
    position = (
        F.row_number().over(Window.partitionBy("cell").orderBy("draw", "tie")) - 1
    ).alias("position")
    if not crowded:
        return df.select("cell", "row", position)
    is_skewed = F.col("cell").isin(crowded)
    skewed_df = repeat_rows(
        with_row_offsets(df.filter(is_skewed), ["cell"], ["draw", "tie"])
    )
    non_skewed_df = df.filter(~is_skewed).select("cell", "row", position)
    return non_skewed_df.union(
        skewed_df.selectExpr("cell", "row", "rows_before + copy")
    )


def _resolve_shard_weights(shards: ShardSpec) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and at least one must be positive"
        )
    return weights
