"""Substring deduplication by relative Lempel-Ziv parsing against indexed reference blocks.

The reference is the corpus itself. Partitioning it by position would require comparing every document with every
block, so it is partitioned by content instead. Texts are split into overlapping passages, each keyed by an anchor
that identical windows share, and all passages with the same anchor go to the same block. A document is therefore
parsed against exactly the blocks that could yield a long match.

Only hashes are shuffled for the whole corpus. Passage text is sent to a block only if its anchor occurs more than
once, and identical passages are deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.llm.columns import (
    WORD_PATTERN,
    left_join_skewed,
    releasing_shuffles,
    unique_column_name,
    text_hash,
    encode_utf8,
    expand_struct,
)
from unstick.llm.lempel_ziv import ReferenceBlock, split_into_passages, duplicate_spans
from unstick.llm.texts import iter_text_chunks, map_texts
from unstick.operators.joins import lookup
from unstick.sources.workspace import materialize, get_shuffle_partitions

# An anchor is a hot key if its distinct passages would fill more than this fraction of a block.
_CROWDED_SHARE = 0.2

_REMOVAL = "n_words long, n_removed long, duplicate_spans array<struct<start: int, end: int>>, kept_text binary"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    anchor_words: int = 12,
    block_words: int = 200_000,
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Duplicates are detected on the original
    input, not on the text left after removal. Adds `n_words`, `n_removed`, `duplicate_spans` (zero-based word
    offsets, end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    Null and empty texts have no words, and nothing is removed from texts shorter than a window. Identical rows count
    as duplicates of each other. Texts are not truncated, ids are not required, and empty input returns an empty
    DataFrame. `anchor_words` and `block_words` (the size of a block indexed by one task) only affect performance.
    """
    if min(window, anchor_words, block_words) < 1:
        raise ValueError("window, anchor_words and block_words must be positive")
    texts = documents.select(text_hash(text).alias("key"), F.col(text).alias("text"))
    with releasing_shuffles(documents.sparkSession):
        spans = _find_spans(texts, window, min(anchor_words, window), block_words)
    spans_column = unique_column_name(documents, "spans")
    spans_by_text = spans.groupBy("key").agg(
        F.collect_set(F.array("start", "end")).alias(spans_column)
    )
    with_spans = left_join_skewed(documents, text_hash(text), spans_by_text)
    cleaned = expand_struct(
        with_spans, map_texts(_remove_spans, _REMOVAL, text, spans_column)
    ).drop(spans_column)
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_spans(
    texts: DataFrame, window: int, anchor_words: int, block_words: int
) -> DataFrame:
    """Return possibly overlapping (key, start, end) spans that cover the duplicate windows in (key, text) rows."""
    all_occurrences = materialize(_locate_passages(texts, window, anchor_words))
    repeated_anchors = (
        all_occurrences.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
    )
    occurrences = materialize(
        lookup(all_occurrences, repeated_anchors, ["anchor"], "semi").drop("sightings")
    )
    passages = materialize(_deduplicate_passages(occurrences, texts))
    find_duplicates = (
        _find_duplicate_spans_skewed if anchor_words < window else _find_duplicate_spans
    )
    spans = materialize(find_duplicates(passages, window, block_words))
    # Keep this a sort-merge join so that Spark can split a skewed passage's occurrences across tasks.
    joined = lookup(
        occurrences.withColumnRenamed("start", "origin"),
        spans.hint("merge"),
        ["anchor", "digest"],
        "inner",
    )
    return joined.selectExpr("key", "origin + start AS start", "origin + end AS end")


def _locate_passages(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def locate_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"]):
                if passages := split_into_passages(chunk, window, anchor_words):
                    keys = batch["key"][row_slice].take(passages.pop("text"))
                    yield pa.record_batch({"key": keys, **passages})

    schema = f"key {dict(texts.dtypes)['key']}, start int, words int, anchor long, digest long, sightings int"
    return texts.withColumn("text", encode_utf8("text")).mapInArrow(
        locate_in_batches, schema
    )


def _deduplicate_passages(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct passage with its count (`copies`) and its `text`, extracted from one occurrence."""
    distinct = occurrences.groupBy("anchor", "digest", "words").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    passages_by_text = distinct.groupBy(F.col("place.key").alias("key")).agg(
        F.sort_array(
            F.collect_list(
                F.struct("place.start", "anchor", "digest", "words", "copies")
            )
        ).alias("wanted")
    )
    return (
        texts.dropDuplicates(["key"])
        .join(passages_by_text, "key")
        .select(
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("all_words"),
            "wanted",
        )
        .select("all_words", F.inline("wanted"))
        .withColumn(
            "text", F.expr("array_join(slice(all_words, start + 1, words), ' ')")
        )
        .drop("all_words", "start")
    )


def _find_duplicate_spans_skewed(
    passages: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Run `_find_duplicate_spans` with skew handling, so a phrase used in many contexts cannot overfill a block.

    Passages with hot anchors are searched as a separate corpus, using whole windows as anchors. This distributes
    them evenly, because a whole-window anchor has only one distinct passage.
    """
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("words").alias("load"))
    hot_anchors = materialize(
        anchor_sizes.filter(F.col("load") > block_words * _CROWDED_SHARE).select(
            "anchor"
        )
    )
    if hot_anchors.isEmpty():
        return _find_duplicate_spans(passages, window, block_words)
    skewed_passages = lookup(passages, hot_anchors, ["anchor"], "semi")
    skewed_spans = _find_spans(
        skewed_passages.selectExpr("struct(anchor, digest) AS key", "text"),
        window,
        window,
        block_words,
    )
    return (
        _find_duplicate_spans(
            lookup(passages, hot_anchors, ["anchor"], "anti"), window, block_words
        )
        .union(skewed_spans.select("key.anchor", "key.digest", "start", "end"))
        .union(
            skewed_passages.filter("copies > 1").select(
                "anchor", "digest", F.lit(0), "words"
            )
        )
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return the duplicate spans within each passage as (anchor, digest, start, end)."""

    def parse_block(block: pa.Table) -> pa.Table:
        reference = ReferenceBlock(
            block["text"].combine_chunks(), block["copies"].to_numpy() > 1
        )
        passage_indices, start, end = duplicate_spans(reference, window)
        passage_keys = block.select(["anchor", "digest"]).take(passage_indices)
        return passage_keys.append_column(
            "start", [start.astype(np.int32)]
        ).append_column("end", [end.astype(np.int32)])

    total_words = passages.agg(F.sum("words")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_words / block_words), 4 * get_shuffle_partitions(passages)
    )
    return (
        passages.withColumns(
            {"block": F.pmod("anchor", F.lit(num_blocks)), "text": encode_utf8("text")}
        )
        .groupBy("block")
        .applyInArrow(parse_block, "anchor long, digest long, start int, end int")
    )


def _remove_spans(
    texts: list[bytes], spans_of_texts: list[list[list[int]] | None]
) -> list[tuple]:
    results = []
    for text, spans in zip(texts, spans_of_texts):
        words = text.split()
        kept_words = []
        merged_spans = []
        max_end = 0
        for start, end in sorted(spans or ()):
            kept_words += words[max_end:start]
            if merged_spans and start <= max_end:
                start = merged_spans.pop()[0]
            max_end = max(max_end, end)
            merged_spans.append((start, max_end))
        kept_words += words[max_end:]
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                merged_spans,
                b" ".join(kept_words),
            )
        )
    return results
