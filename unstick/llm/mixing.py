"""Mix sources to target weights by upsampling and downsampling documents, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unstick.llm.columns import left_join_skewed, hash_uniform, word_count
from unstick.operators.ordered import before, with_running_range_partitioned
from unstick.sources.workspace import materialize


@dataclass(frozen=True)
class Mixture:
    """Allocates `budget` times the corpus size to sources by weight, capping each at `max_repeats` times its size.

    `weights` maps sources to weights; None is the key for the null source, and unlisted sources get weight 0. If it
    is a sequence, weights are assigned round-robin to the sources in code point order, with null last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_repeats)
        ):
            raise ValueError(
                "weights, budget and max_repeats must be finite and not negative, and one weight positive"
            )


def compute_source_rates(
    documents: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `target` size and sampling `rate` (target / source size).

    `size` is a document's token count and defaults to the word count of `text`. Any allocation above a source's
    cap is redistributed by weight until no source exceeds its cap. A source of size 0 has target and rate 0.
    """
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0))
    source_sizes = documents.groupBy("source").agg(F.sum(size).alias("source_size"))
    sources = materialize(_with_weights(source_sizes, mixture.weights))
    max_size = F.col("source_size") * float(mixture.max_repeats)
    target = F.least(
        max_size,
        F.col("weight") * _solve_size_per_weight(sources, max_size, mixture.budget),
    )
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(
        0.0
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_mixture(
    documents: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add the `compute_source_rates` columns and `copies`, the number of times each document appears in the mix.

    `copies` is the rate rounded down, plus one with probability equal to its fractional part. Sampling hashes the
    seed and `id_columns`, so results are reproducible and duplicate rows get the same number of copies.

    A null source is treated as its own source. Null or empty texts have size 0 and use their source's rate. Long
    texts are counted in full, and empty input produces empty output. Documents are not shuffled unless there are
    too many sources for a broadcast join.
    """
    rates = compute_source_rates(documents, mixture, size).withColumnRenamed(
        "source", "key"
    )
    base_copies = F.floor("rate")
    round_up = (
        hash_uniform(F.lit("mix"), F.lit(mixture.seed), *id_columns)
        < F.col("rate") - base_copies
    )
    return left_join_skewed(documents, F.col("source"), rates).withColumn(
        "copies", base_copies + round_up.cast("long")
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Build the mixed corpus by repeating each `plan_mixture` row `copies` times, with a zero-based `copy` index."""
    sampled_df = plan_mixture(documents, mixture, size, id_columns).filter("copies > 0")
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (F.lit(name), F.lit(float(weight)))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = F.create_map(*chain.from_iterable(entries)).cast(
            "map<string, double>"
        )
        default_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), default_weight)
        )
    ranked_df = with_running_range_partitioned(
        sources, [], ["source IS NULL", "source"], ahead=before(F.sum, F.lit(1))
    )
    weight_idx = (F.coalesce("ahead", F.lit(0)) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    ).drop("ahead")


def _solve_size_per_weight(
    sources: DataFrame, max_size: Column, budget: float
) -> float:
    """Find the size per unit weight by water-filling: increase it until uncapped sources use the remaining budget."""
    size_per_weight = 0.0
    while True:
        capped = max_size <= F.col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, max_size).otherwise(0)),
            F.sum(F.when(~capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
