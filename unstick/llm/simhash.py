"""Near-duplicate detection with SimHash, using a grid over per-segment bit counts to generate candidate pairs.

Each fingerprint is embedded as a vector of its per-segment popcounts. Flipping one bit changes one count by one, so
the Manhattan distance between two embeddings never exceeds the Hamming distance between their fingerprints. A range
join on the embedding grid therefore has no false negatives, and candidates are verified by exact Hamming distance.

Fingerprints are deduplicated before indexing, and the grid is refined until no cell exceeds the size limit. This
bounds the number of candidates per fingerprint, regardless of the size of the corpus or of a near-duplicate group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from unstick.llm.columns import row_hash, unique_column_name
from unstick.llm.components import connected_components
from unstick.llm.texts import map_texts
from unstick.operators.components import relabel
from unstick.operators.joins import lookup
from unstick.sources.workspace import materialize, get_shuffle_partitions

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most `max_distance` bits.

    Fingerprints are computed from shingles of `shingle_words` words, hashed with `seed`. The other settings only
    affect performance. The segment width starts at `segment_bits` and is halved while any grid cell contains more
    than `cell_limit` fingerprints. Grid rows per fingerprint grow as the number of segments to the power of half
    the distance. `task_links` is the maximum number of edges that one task may process in memory.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segment_bits: int = 4
    cell_limit: int = 32
    task_links: int = 250_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "shingle_words must be positive, max_distance not negative, segment_bits a factor of 16"
            )


def fingerprint(text: Column | str, settings: SimHash = SimHash()) -> Column:
    """Return a text's 64-bit SimHash as a long, by a per-bit majority vote over the XXH64 hashes of its shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is treated
    as one shingle. Null texts and texts without words have fingerprint 0. Tied bits are 0.
    """
    return map_texts(
        lambda texts: [_compute_fingerprint(value, settings) for value in texts],
        "long",
        text,
    )


def near_duplicate_groups(
    documents: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, hex `fingerprint` and `component_id` (the lowest id in its connected component).

    Texts without words are matched like any others, so they form one group. Long texts are not truncated, and
    duplicate rows are preserved. Rows with null ids are grouped too; `component_id` is null only if all ids in the
    group are null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        documents.select(
            F.col(id_column).alias("id"), fingerprint(text, settings).alias("bits")
        )
    )
    members = _group_fingerprints(fingerprints, "id", settings)
    labeled = lookup(
        members,
        members.groupBy("family").agg(F.min("id").alias("component_id")),
        ["family"],
    )
    return lookup(
        fingerprints, labeled.select("bits", "component_id"), ["bits"]
    ).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest id, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the whole row.
    """
    rank = F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        row_hash(documents).alias("row"),
    )
    fingerprints = materialize(
        documents.select(rank.alias("rank"), fingerprint(text, settings).alias("bits"))
    )
    key = unique_column_name(documents, "row")
    keys_to_keep = (
        _group_fingerprints(fingerprints, "rank", settings)
        .groupBy("family")
        .agg(F.min("rank")["row"].alias(key))
    )
    # Exact duplicates are combined map-side, and the join reuses the same shuffle.
    distinct = documents.withColumn(key, row_hash(documents)).dropDuplicates([key])
    return distinct.join(keys_to_keep, key, "semi").drop(key)


def find_similar_pairs(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return the pairs (a, b) of distinct `bits` within `max_distance`, each at least once in either order.

    Each side of the join is expanded by half the distance, so nearby embeddings share a cell. For the embedding with
    more set bits, at least half of the steps towards the other are decrements, so that side only expands downwards.
    """
    width = _choose_segment_width(fingerprints, settings)
    # Repartition explicitly, because size-based partitioning would not account for the explode that follows.
    repartitioned = fingerprints.select("bits").repartition(
        get_shuffle_partitions(fingerprints), "bits"
    )
    embedded = repartitioned.withColumn("cell", _embedding(width))
    half_distance = settings.max_distance // 2
    left = _explode_nearby_cells(
        embedded, width, settings.max_distance - half_distance, upwards=False
    )
    right = _explode_nearby_cells(embedded, width, half_distance, upwards=True)
    candidates = left.withColumnRenamed("bits", "a").join(
        right.withColumnRenamed("bits", "b"), "cell"
    )
    return candidates.filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {settings.max_distance}"
    ).select("a", "b")


def _group_fingerprints(
    fingerprints: DataFrame, value_column: str, settings: SimHash
) -> DataFrame:
    """Return each distinct fingerprint with its minimum `value_column` and its connected component label, `family`."""
    distinct = materialize(
        fingerprints.groupBy("bits").agg(F.min(value_column).alias(value_column))
    )
    labels = connected_components(
        find_similar_pairs(distinct, settings), settings.task_links
    )
    return relabel(distinct.withColumn("family", F.col("bits")), "family", labels)


def _choose_segment_width(fingerprints: DataFrame, settings: SimHash) -> int:
    """Return the largest width that keeps all cells within the limit. At width 1, each fingerprint has its own cell."""
    width = settings.segment_bits
    exceeds_limit = F.col("count") > settings.cell_limit
    while (
        width > 1
        and not fingerprints.groupBy(_embedding(width).alias("cell"))
        .count()
        .filter(exceeds_limit)
        .isEmpty()
    ):
        width //= 2
    return width


def _embedding(width: int) -> Column:
    """Pack the per-segment popcounts into one long in unary: a count of c sets the segment's lowest c bits."""
    counts = {
        offset: f"bit_count(shiftrightunsigned(bits, {offset}) & {(1 << width) - 1})"
        for offset in range(0, _FINGERPRINT_BITS, width)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in counts.items()
        )
    )


def _explode_nearby_cells(
    embedded: DataFrame, width: int, steps: int, upwards: bool
) -> DataFrame:
    """Explode each fingerprint to all cells within `steps`. A step decrements a count or, if `upwards`, may increment it."""
    low_bits_mask = " | ".join(
        f"shiftleft(1L, {offset})" for offset in range(0, _FINGERPRINT_BITS, width)
    )
    flippable_bits = f"cell & ~shiftrightunsigned(cell & ~({low_bits_mask}), 1)"
    if upwards:
        flippable_bits += f" | ~cell & (shiftleft(cell, 1) | ({low_bits_mask}))"
    flip_masks = ", ".join(
        ["0L", *(f"shiftleft(1L, {bit})" for bit in range(_FINGERPRINT_BITS))]
    )
    for step in range(steps):
        exploded = embedded.selectExpr(
            "*", f"explode(array({flip_masks})) AS move"
        ).filter(f"move & ({flippable_bits}) = move")
        embedded = exploded.selectExpr("bits", "cell ^ move AS cell")
        embedded = embedded.distinct() if step else embedded
    return embedded


def _compute_fingerprint(text: bytes, settings: SimHash) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(settings.shingle_words, len(words))))
    )
    digests = b"".join(
        map(xxh64_digest, map(b" ".join, shingles), repeat(settings.seed))
    )
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE])
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
