"""Executor-side substring deduplication: passage splitting and Lempel-Ziv factorization of passage blocks."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def split_into_passages(
    texts: list[bytes], window: int, anchor_words: int
) -> dict[str, np.ndarray] | None:
    """Group each text's sliding windows into passages: runs of consecutive windows with the same anchor.

    A window's anchor is its minimizer: the smallest hash among its n-grams of `anchor_words` words. Identical
    windows therefore have the same anchor. Each window belongs to exactly one passage. `sightings` is 2 if the
    anchor comes from multiple positions, meaning the passage may contain internal duplicates, and 1 otherwise.
    Returns None if all texts are shorter than `window` words.
    """
    words = [text.split() for text in texts]
    counts = np.array([len(text_words) for text_words in words], np.int64)
    if counts.max(initial=0) < window:
        return None
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum()
    )
    word_text_idx = np.repeat(np.arange(len(texts)), counts)
    window_starts = np.flatnonzero(
        word_text_idx[: len(hashes) - window + 1] == word_text_idx[window - 1 :]
    )
    text_idx = word_text_idx[window_starts]

    ngram_hashes = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
    for offset in range(anchor_words):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    ngrams_per_window = window - anchor_words + 1
    anchor_pos = _sliding_window_argmin(ngram_hashes, ngrams_per_window)[window_starts]
    anchors = ngram_hashes[anchor_pos]

    # The anchor never changes in periodic text, so also split runs every `ngrams_per_window` windows.
    window_idx = np.arange(len(window_starts))
    is_run_start = np.r_[
        True, (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    ]
    first = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_run_start))
        % ngrams_per_window
        == 0
    )
    last = np.r_[first[1:], len(window_starts)] - 1
    start = window_starts[first]
    end = window_starts[last] + window
    hash_bytes = hashes.tobytes()
    digests = [
        xxh3_64_intdigest(hash_bytes[low:high])
        for low, high in zip((8 * start).tolist(), (8 * end).tolist())
    ]
    return {
        "text": text_idx[first],
        "start": (start - (np.cumsum(counts) - counts)[text_idx[first]]).astype(
            np.int32
        ),
        "words": (end - start).astype(np.int32),
        "anchor": anchors[first].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "sightings": (1 + (anchor_pos[first] != anchor_pos[last])).astype(np.int32),
    }


def _sliding_window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each window, comparing upper 32 bits. Ties go to the leftmost."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)


class ReferenceBlock:
    """Distinct passages, encoded as word ids, concatenated and indexed by a suffix array.

    `is_duplicated` flags the passages that occurred more than once before deduplication.
    """

    def __init__(self, passages: pa.Array, is_duplicated: np.ndarray):
        words = pc.split_pattern(passages, " ")
        lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
        encoded = words.flatten().dictionary_encode()
        # End each passage with a unique sentinel so that matches cannot cross passage boundaries.
        sentinels = len(encoded.dictionary) + np.arange(len(passages))
        symbols = np.insert(
            encoded.indices.to_numpy().astype(np.int64), np.cumsum(lengths), sentinels
        )
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.passage_at = np.repeat(np.arange(len(passages)), lengths + 1)
        self._repeated = is_duplicated

        # Prefix doubling: `_ranks[level]` orders the suffixes by their first 2 ** level symbols.
        self._ranks = [symbols]
        while (width := 1 << len(self._ranks) - 1) < lengths.max():
            rank_pairs = self._ranks[-1] * len(symbols)
            rank_pairs[:-width] += self._ranks[-1][width:]
            self._ranks.append(np.unique(rank_pairs, return_inverse=True)[1])
        suffix_array = np.argsort(self._ranks[-1])
        self._neighbours = np.empty((2, len(suffix_array)), np.int64)
        self._neighbours[:, suffix_array] = np.roll(suffix_array, 1), np.roll(
            suffix_array, -1
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest word sequence starting at each position that also occurs elsewhere."""
        neighbours = self._neighbours[:, positions]
        lcp_lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lcp_lengths += (
                ranks[positions + lcp_lengths] == ranks[neighbours + lcp_lengths]
            ).astype(np.int64) << level
        passage_idx = self.passage_at[positions]
        return np.where(
            self._repeated[passage_idx],
            self.ends[passage_idx] - positions,
            lcp_lengths.max(axis=0),
        )


def duplicate_spans(
    block: ReferenceBlock, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (passage, start, end) of spans covered by matches of at least `window` words, using greedy factorization.

    A factor boundary can split a duplicate window into two short factors, so windows that cross a boundary
    are also matched. This makes the result exact.
    """
    match_starts, match_lengths = [], []
    position = block.starts
    last_window = block.ends - window
    while position.size:
        factor_length = block.longest_match(position)
        boundary = position + np.maximum(factor_length, 1)
        straddling = _concat_ranges(
            np.maximum(position, boundary - window) + 1,
            np.minimum(boundary, last_window + 1),
        )
        match_starts += [position, straddling]
        match_lengths += [factor_length, block.longest_match(straddling)]
        is_active = boundary <= last_window
        position = boundary[is_active]
        last_window = last_window[is_active]

    starts = np.concatenate(match_starts)
    lengths = np.concatenate(match_lengths)
    is_long = lengths >= window
    size = len(block.passage_at)
    coverage = np.cumsum(
        np.bincount(starts[is_long], minlength=size)
        - np.bincount((starts + lengths)[is_long], minlength=size)
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
    )
    passage_idx = block.passage_at[span_starts]
    return (
        passage_idx,
        span_starts - block.starts[passage_idx],
        span_ends - block.starts[passage_idx],
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into a single array."""
    sizes = np.maximum(stops - starts, 0)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
