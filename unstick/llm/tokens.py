"""Byte-pair encoding (BPE) token counting with a heap and a linked list, without generating token ids."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from unstick.llm.columns import encode_utf8
from unstick.llm.texts import map_texts

# Limits for the per-task token count cache: the number of entries and the length of a cached segment.
_MAX_CACHED_SEGMENTS = 1 << 19
_MAX_CACHED_SEGMENT_LENGTH = 64

_POSITION_BITS = 32


def count_tokens(
    documents: DataFrame,
    model_path: str | os.PathLike,
    limit: int = 4096,
    split_pattern: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens), without a shuffle.

    `model_path` is a SentencePiece BPE model with byte fallback or, if `split_pattern` is given, a tiktoken rank
    file. It is read on the driver and serialized with the tasks. Counts match those libraries, excluding BOS and
    EOS tokens; strings such as `<s>` are treated as ordinary text.

    Null and empty texts have zero bytes and tokens. Texts are not truncated. Among pairs of equal rank, the leftmost
    is merged first. Every row is counted, including duplicates. Empty input returns an empty DataFrame.
    """
    model = Path(model_path).read_bytes()
    counter = (
        ByteLevelTokenCounter(model, split_pattern)
        if split_pattern
        else SentencePieceTokenCounter(model)
    )
    size_columns = {
        "n_bytes": F.length(encode_utf8(text)).cast("long"),
        "n_tokens": map_texts(counter, "long", text),
    }
    return documents.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def count_merges(segment: AnyStr, get_rank: Callable[[AnyStr], int | None]) -> int:
    """Count the BPE merges in a segment, lowest rank first, from single characters or bytes. Ranks must be positive.

    Symbols are indexed by start position, and `next_pos` and `prev_pos` form a doubly linked list of the active ones.
    `pair_entries[i]` is the current heap entry for the pair starting at i; any other entry for i is stale.
    """
    size = len(segment)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pair_entries = [
        (rank := get_rank(segment[i : i + 2])) and rank << _POSITION_BITS | i
        for i in range(size - 1)
    ] + [None]
    heap = list(filter(None, pair_entries))
    heapify(heap)
    num_merges = 0
    position_mask = (1 << _POSITION_BITS) - 1
    while heap:
        entry = heappop(heap)
        left = entry & position_mask
        if pair_entries[left] != entry:
            continue
        num_merges += 1
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        pair_entries[left] = pair_entries[right] = None
        if end < size and (rank := get_rank(segment[left : next_pos[end]])):
            pair_entries[left] = entry = rank << _POSITION_BITS | left
            heappush(heap, entry)
        if left:
            prev_start = prev_pos[left]
            pair_entries[prev_start] = entry = (
                rank := get_rank(segment[prev_start:end])
            ) and rank << _POSITION_BITS | prev_start
            if entry:
                heappush(heap, entry)
    return num_merges


class SentencePieceTokenCounter:
    """Counts SentencePiece tokens as the number of initial symbols minus the number of merges.

    Two characters can only merge if they are adjacent in some vocabulary piece. Texts are split between all other
    character pairs, which gives roughly word-sized segments, and each distinct segment is processed only once.
    """

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        special_flags = map(
            any,
            zip(
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_byte(ids),
            ),
        )
        regular_ids = [
            piece_id
            for piece_id, is_special in zip(ids, special_flags)
            if not is_special
        ]
        scores = processor.get_score(regular_ids)
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores), reverse=True), 1)
        }
        self._ranks = {
            piece: rank_by_score[score]
            for piece, score in zip(processor.id_to_piece(regular_ids), scores)
        }
        self._counts = _SegmentCountCache(partial(_count_piece_tokens, self._ranks))

        sample_text = "".join(list(self._ranks)[::50]) + "\U0010fffd"
        if self._counts[processor.normalize(sample_text)] != len(
            processor.encode(sample_text)
        ):
            raise ValueError(
                "the model must be a SentencePiece BPE model with byte fallback"
            )

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        normalized = [self._library.normalize(text) for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        joined = b"".join(normalized)

        char_to_id, can_merge = self._adjacency
        char_ids = char_to_id[_code_points(joined.decode())]
        is_boundary = np.r_[np.frombuffer(joined, np.uint8) & 0xC0 != 0x80, True]
        is_boundary[np.flatnonzero(is_boundary)[1:-1]] = ~can_merge[
            char_ids[:-1], char_ids[1:]
        ]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1,
            pa.py_buffer(segment_offsets),
            pa.py_buffer(joined),
        )
        encoded = segments.dictionary_encode()
        counts = list(
            map(
                self._counts.__getitem__,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        cumulative_counts = np.r_[
            0, np.cumsum(np.array(counts, np.int64)[encoded.indices.to_numpy()])
        ]
        return np.diff(
            cumulative_counts[np.searchsorted(segment_offsets, text_offsets)]
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """A code point to id lookup (0 if out of vocabulary), and a matrix of the id pairs adjacent in any piece."""
        alphabet, char_indices = np.unique(
            _code_points("".join(self._ranks)), return_inverse=True
        )
        char_to_id = np.zeros(0x110000, np.int32)
        char_to_id[alphabet] = np.arange(1, len(alphabet) + 1)
        pair_starts = np.delete(
            np.arange(len(char_indices)),
            np.cumsum([len(piece) for piece in self._ranks]) - 1,
        )
        can_merge = np.zeros((len(alphabet) + 1,) * 2, bool)
        can_merge[char_indices[pair_starts] + 1, char_indices[pair_starts + 1] + 1] = (
            True
        )
        return char_to_id, can_merge


class ByteLevelTokenCounter:
    """Counts byte-level BPE tokens, using a regex to pre-tokenize texts into segments."""

    def __init__(self, rank_file: bytes, split_pattern: str):
        ranks = {
            b64decode(piece): int(rank) + 1
            for piece, rank in map(bytes.split, rank_file.splitlines())
        }
        self._counts = _SegmentCountCache(partial(_count_byte_tokens, ranks))
        self._pattern = regex.compile(split_pattern)

    def __call__(self, texts: list[bytes]) -> list[int]:
        matches_per_text = (
            self._pattern.finditer(text.decode(errors="replace")) for text in texts
        )
        return [
            sum(self._counts[match[0]] for match in matches)
            for matches in matches_per_text
        ]


class _SegmentCountCache(dict):
    """Token counts by segment. Only short segments are cached, and the cache is cleared when full."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, segment: str) -> int:
        num_tokens = self._count(segment)
        if len(self) >= _MAX_CACHED_SEGMENTS:
            self.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = num_tokens
        return num_tokens


def _count_byte_tokens(ranks: dict[bytes, int], segment: str) -> int:
    """Count byte-level BPE tokens. A segment in the vocabulary is one token, even if no merges would produce it."""
    symbols = segment.encode()
    return 1 if symbols in ranks else len(symbols) - count_merges(symbols, ranks.get)


def _count_piece_tokens(ranks: dict[str, int], segment: str) -> int:
    """Count SentencePiece tokens. Out-of-vocabulary characters fall back to UTF-8 bytes, which are never merged."""
    num_symbols = len(segment) + sum(
        [len(char.encode()) - 1 for char in segment if char not in ranks]
    )
    return num_symbols - count_merges(segment, ranks.get)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
