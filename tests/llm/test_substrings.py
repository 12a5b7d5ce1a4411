import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, row_counts, rows
from unstick.llm import queries, queries_sql, substrings
from unstick.llm.lempel_ziv import ReferenceBlock, split_into_passages, duplicate_spans
from unstick.llm.substrings import remove_repeated_passages


def brute_force_duplicate_positions(texts, window):
    starts_by_text = [range(len(words) - window + 1) for words in texts]
    window_counts = Counter(
        tuple(words[i : i + window])
        for words, starts in zip(texts, starts_by_text)
        for i in starts
    )
    return [
        {
            position
            for i in starts
            if window_counts[tuple(words[i : i + window])] > 1
            for position in range(i, i + window)
        }
        for words, starts in zip(texts, starts_by_text)
    ]


def assert_matches_brute_force(result, records, window):
    texts = [(text or "").encode().split() for _, text in records]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed_positions),
            b" ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ).decode(),
        )
        for (doc_id, _), words, removed_positions in zip(
            records, texts, brute_force_duplicate_positions(texts, window)
        )
    )
    assert row_counts(result, "doc_id", "n_words", "n_removed", "kept_text") == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("ab", min_size=6, max_size=24), min_size=1, max_size=5, unique=True
    ),
    st.integers(1, 6),
)
def test_greedy_parse_with_boundary_checks_finds_all_duplicate_windows(texts, window):
    block = ReferenceBlock(
        pa.array([" ".join(text).encode() for text in texts]),
        np.zeros(len(texts), bool),
    )
    actual = [set() for _ in texts]
    for passage_index, start, end in zip(*duplicate_spans(block, window)):
        actual[passage_index] |= set(range(start, end))
    assert actual == brute_force_duplicate_positions(texts, window)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text("abc", max_size=40), max_size=4),
    anchor_words=st.integers(1, 5),
)
def test_every_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    texts, anchor_words
):
    columns = split_into_passages(
        [" ".join(text).encode() for text in texts], 5, anchor_words
    )
    passages = (
        zip(columns["text"], columns["start"], columns["words"], columns["anchor"])
        if columns
        else []
    )
    windows = [
        (text_index, i, anchor)
        for text_index, start, num_words, anchor in passages
        for i in range(start, start + num_words - 4)
    ]
    assert [window[:2] for window in windows] == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - 4)
    ]
    window_anchor_pairs = {
        (texts[text_index][i : i + 5], anchor) for text_index, i, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


def test_handles_edge_case_rows(spark):
    at_threshold, below_threshold, repeated_passage, duplicate_doc, long_doc = (
        generate_text(seed, n) for seed, n in enumerate([35, 34, 40, 50, 300_000])
    )
    records = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " ".join(["before", *at_threshold, "between", *below_threshold, "after"])),
        (4, "\r\n\x0b".join([*below_threshold, "é\xa0ü", *at_threshold])),
        (None, " ".join([*repeated_passage, "once", *repeated_passage])),
        (None, " ".join(word.upper() for word in at_threshold)),
        *[(5, " ".join(duplicate_doc)), (6, "short twins stay")] * 2,
        (7, "la " * 35),
        (8, "lo " * 36),
        (9, " ".join([*long_doc, "x" * 100_000, *long_doc[1000:1100]])),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, records), "N_WORDS", "start"
        )
    )
    assert_matches_brute_force(result, records, 35)
    assert_conflicting_columns_preserved(result)
    (spans,) = result.filter("kept_text = 'once'").select("duplicate_spans").first()
    assert spans == [(0, 40), (41, 81)]


@pytest.mark.parametrize(("block_words", "searches"), [(1_000_000, 1), (1_500, 2)])
def test_handles_frequent_phrase_in_varied_contexts(
    spark, many_partitions, monkeypatch, block_words, searches
):
    rng = random.Random(0)

    def generate_noise():
        return rng.choices("abcd", k=rng.randrange(25))

    records = [
        (
            n,
            " ".join(
                [
                    *generate_noise(),
                    *(generate_text(1, 6) if n % 3 == 0 else []),
                    *generate_noise(),
                ]
            ),
        )
        for n in range(600)
    ]
    calls = []
    original_find_spans = substrings._find_spans
    monkeypatch.setattr(
        substrings,
        "_find_spans",
        lambda *args: calls.append(1) or original_find_spans(*args),
    )
    result = remove_repeated_passages(
        table(spark, DOCUMENTS_SCHEMA, records), 9, 3, block_words
    )
    assert_matches_brute_force(result, records, 9)
    assert len(calls) == searches


def test_handles_empty_input(spark):
    assert (
        rows(remove_repeated_passages(documents(spark, [])), "doc_id", "kept_text")
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    assert_matches_sql(
        queries.substring_dedup(spark, sf_dir), queries_sql.SUBSTRING_DEDUP, sf_dir
    )
