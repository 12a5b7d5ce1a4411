"""Benchmark decontamination using word-level edit distance with a pigeonhole filter.

An item allowed k edits is split into k + 1 chunks. Each edit affects at most one chunk, so any match within k edits
contains at least one chunk unchanged. Documents are scanned for exact chunk matches, and the words around each hit
are verified with Myers' bit-parallel edit distance.

Items often share a boilerplate phrase, which would make them all candidates. However, k edits also leave one of an
item's k + 1 rarest words intact, so such items are verified only if the text contains one of their rare words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain, compress, count, pairwise, product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unstick.llm.columns import (
    left_join_skewed,
    unique_column_name,
    text_hash,
    encode_utf8,
)
from unstick.llm.texts import map_texts, normalized_words
from unstick.sources.workspace import materialize

# Minimum chunk length in words, and the length of the prefix used to index chunks.
PIECE_WORDS = 3

# A prefix shared by more than this many chunks is treated as boilerplate.
_STOCK_PIECES = 16

# Per-item overhead in a task's index, in equivalent bytes of text.
_ITEM_OVERHEAD = 16

Phrase = tuple[bytes, ...]
ItemChunk = tuple[int, int, int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    block_bytes: int = 8 << 20,
    text: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of (item_id, distance, end) for each `benchmark` item found.

    Matching ignores case and punctuation. An item of n words matches within floor(`error_rate` * n) word
    insertions, deletions or substitutions; this limit is lowered if chunks would be shorter than three words.
    `distance` is the minimum edit distance, and `end` is the word position where the first match at that
    distance ends.

    Items are sent to tasks in blocks of about `block_bytes`. With a single block the documents are not shuffled;
    each additional block requires another scan.

    Null or empty texts never match. Items under three words are ignored, as they could appear in any text. Long
    texts and items are not truncated. Duplicate documents each get their matches, and items are deduplicated.
    An empty benchmark produces no matches, and empty input produces empty output.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    total_bytes = items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    return_type = f"array<struct<item_id: {dict(items.dtypes)['item_id']}, distance: int, end: int>>"

    def match_block(block_id: int) -> Column:
        rows = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .collect()
        )
        return map_texts(
            ItemMatcher([(item_id, bytes(item)) for item_id, item in rows], error_rate),
            return_type,
            text,
        )

    extra_matches = unique_column_name(documents, "further")
    if num_blocks == 1:
        df = documents.withColumn(extra_matches, F.lit(None).cast(return_type))
    else:
        scans = (
            documents.select(
                text_hash(text).alias("key"), match_block(i).alias("found")
            )
            for i in range(1, num_blocks)
        )
        hits = reduce(
            DataFrame.union,
            (materialize(scan.select("key", F.explode("found"))) for scan in scans),
        )
        df = left_join_skewed(
            documents,
            text_hash(text),
            hits.groupBy("key").agg(F.collect_set("col").alias(extra_matches)),
        )
    matches = F.sort_array(
        F.concat(match_block(0), F.coalesce(extra_matches, F.array()))
    )
    return (
        df.withColumn("matches", matches)
        .drop(extra_matches)
        .withColumn("contaminated", F.size("matches") > 0)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: Any
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    nested = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(nested, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


class ItemMatcher:
    """Matches texts against one block of (item id, text) pairs. The index is built lazily on the executor."""

    def __init__(self, items: Sequence[tuple[Any, bytes]], error_rate: float):
        self._items = items
        self._error_rate = error_rate

    def __call__(self, texts: list[bytes]) -> list[list[tuple[Any, int, int]]]:
        return [list(self._matches(normalized_words(text))) for text in texts]

    def _matches(self, words: list[bytes]) -> Iterator[tuple[Any, int, int]]:
        starts_by_item = defaultdict(set)
        for position, (item_idx, start, end) in self._possible_hits(words):
            if (
                words[position : position + end - start]
                == self._words[item_idx][start:end]
            ):
                starts_by_item[item_idx].add(position - start)
        for item_idx, starts in starts_by_item.items():
            item = self._words[item_idx]
            max_edits = self._budget(item)
            regions = _merge_ranges(
                [
                    (max(pos - max_edits, 0), pos + len(item) + max_edits)
                    for pos in sorted(starts)
                ]
            )
            distance, end = min(
                closest_occurrence(item, words[low:high], low) for low, high in regions
            )
            if distance <= max_edits:
                yield self._items[item_idx][0], distance, end

    def _possible_hits(self, words: list[bytes]) -> Iterator[tuple[int, ItemChunk]]:
        """Yield candidate (position, chunk) pairs where the chunk's prefix occurs in `words`."""
        ngrams = zip(*(words[offset:] for offset in range(PIECE_WORDS)))
        positions_by_prefix = defaultdict(list)
        for position in compress(count(), map(self._pieces.__contains__, ngrams)):
            positions_by_prefix[tuple(words[position : position + PIECE_WORDS])].append(
                position
            )
        vocabulary = set(words) if positions_by_prefix else set()
        for prefix, positions in positions_by_prefix.items():
            chunks = self._pieces[prefix]
            if chunks_by_word := self._stock_pieces.get(prefix):
                chunks = {
                    chunk
                    for word in chunks_by_word.keys() & vocabulary
                    for chunk in chunks_by_word[word]
                }
            yield from product(positions, chunks)

    def _budget(self, item: list[bytes]) -> int:
        return min(int(self._error_rate * len(item)), len(item) // PIECE_WORDS - 1)

    @cached_property
    def _words(self) -> list[list[bytes]]:
        return [normalized_words(text) for _, text in self._items]

    @cached_property
    def _pieces(self) -> dict[Phrase, list[ItemChunk]]:
        """All chunks as (item index, start, end), keyed by prefix."""
        chunks_by_prefix = defaultdict(list)
        for item_idx, item in enumerate(self._words):
            if num_chunks := self._budget(item) + 1:
                for start, end in pairwise(
                    len(item) * i // num_chunks for i in range(num_chunks + 1)
                ):
                    chunks_by_prefix[tuple(item[start : start + PIECE_WORDS])].append(
                        (item_idx, start, end)
                    )
        return chunks_by_prefix

    @cached_property
    def _stock_pieces(self) -> dict[Phrase, dict[bytes, list[ItemChunk]]]:
        """Chunks with a boilerplate prefix, keyed by prefix and then by each of their item's rarest words."""
        word_counts = Counter(chain.from_iterable(self._words))
        rarest_words = [
            set(sorted(item, key=word_counts.get)[: self._budget(item) + 1])
            for item in self._words
        ]
        index = {
            prefix: defaultdict(list)
            for prefix, chunks in self._pieces.items()
            if len(chunks) > _STOCK_PIECES
        }
        for prefix, chunks_by_word in index.items():
            for chunk in self._pieces[prefix]:
                for word in rarest_words[chunk[0]]:
                    chunks_by_word[word].append(chunk)
        return index


def closest_occurrence(
    item: Sequence[bytes], words: Sequence[bytes], offset: int = 0
) -> tuple[int, int]:
    """Return (edit distance, `offset` + end position) for the first span of `words` that best matches `item`.

    Each edit matrix column is stored as two bit vectors of positive and negative vertical deltas (Myers, 1999).
    """
    match_masks: dict[bytes, int] = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_row_mask = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, offset)
    for end, word in enumerate(words, offset + 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, overlapping ranges so that no word is verified twice for the same item."""
    merged = ranges[:1]
    for low, high in ranges[1:]:
        merged.append((merged.pop()[0] if low <= merged[-1][1] else low, high))
    return merged
