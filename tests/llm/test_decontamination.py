"""Decontamination tests using synthetic benchmark items and deliberately edited copies of them."""

import random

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
from tests.support import rows
from unstick.llm import decontamination, queries
from unstick.llm.decontamination import (
    ItemMatcher,
    closest_occurrence,
    drop_contaminated,
    find_contamination,
)
from unstick.llm.texts import normalized_words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_best_match(item, words):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous[i] + (item_word != word),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(item=st.text("abc", min_size=1, max_size=80), text=st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(item, text):
    assert closest_occurrence(item, text) == brute_force_best_match(item, text)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    items=st.lists(st.text("ab", min_size=9, max_size=20), max_size=4),
    text=st.text("ab", min_size=9, max_size=70),
)
def test_matcher_finds_all_matches_within_max_edit_distance(items, text):
    matcher = ItemMatcher(
        [(n, " ".join(item).encode()) for n, item in enumerate(items)], 0.25
    )
    best_matches = [
        (n, *brute_force_best_match(item, text)) for n, item in enumerate(items)
    ]
    (actual,) = matcher([" ".join(text).encode()])
    assert sorted(actual) == [
        (n, distance, end)
        for n, distance, end in best_matches
        if distance <= len(items[n]) // 4
    ]


def test_matcher_agrees_with_brute_force_for_items_with_common_prefix():
    rng = random.Random(0)
    vocabulary = generate_text(0, 60)
    items = [
        vocabulary[:8] + rng.choices(vocabulary, k=rng.randint(1, 12))
        for _ in range(40)
    ]
    matcher = ItemMatcher(
        [(n, " ".join(item).encode()) for n, item in enumerate(items)], 0.25
    )
    for item in items * 3:
        text = list(item)
        for _ in range(len(item) // 4 + rng.randint(-1, 1)):
            position = rng.randrange(6, len(item))
            text[position : position + rng.randint(0, 1)] = ["x"] * rng.randint(0, 1)
        best_matches = [
            (n, *brute_force_best_match(candidate, text))
            for n, candidate in enumerate(items)
        ]
        (actual,) = matcher([" ".join(text).encode()])
        assert sorted(actual) == [
            (n, distance, end)
            for n, distance, end in best_matches
            if distance <= len(items[n]) // 4
        ]


def test_common_prefix_alone_does_not_trigger_verification(monkeypatch):
    verified_items = []
    monkeypatch.setattr(
        decontamination,
        "closest_occurrence",
        lambda *args: verified_items.append(args[0]) or (0, 0),
    )
    items = [
        f"which of the following is true a{n} b{n} c{n} d{n} e{n} f{n}".encode()
        for n in range(1_000)
    ]
    ItemMatcher(list(enumerate(items)), 0.25)(
        [b"which of the following is true " * 100, items[7]]
    )
    assert verified_items == [items[7].split()]


def test_normalization_folds_case_and_strips_punctuation():
    words = normalized_words("“ÉTÉ”—Straße,\xa0ﬁn_2 漢字".encode())
    assert [word.decode() for word in words] == [
        "été",
        "strasse",
        "fin",
        "2",
        "漢",
        "字",
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_handles_fuzzy_matches_and_edge_case_rows(spark, block_bytes):
    item = generate_text(0, 20)
    long_item = generate_text(1, 1_500)
    filler = generate_text(2, 200_000)
    five_edits = [
        *item[:2],
        "x",
        *item[3:6],
        *item[7:10],
        "x",
        *item[10:13],
        "x",
        *item[14:17],
        "x",
        *item[18:],
    ]
    items = [
        *[(1, " ".join(item))] * 2,
        (None, " ".join(long_item)),
        (2, None),
        (3, "?"),
        (4, "two words"),
    ]
    items += [
        (5, " ".join(item).title()),
        *((n, " ".join(generate_text(n, 9))) for n in range(10, 20)),
    ]
    records = [
        (1, " ".join(["intro", *five_edits])),
        (2, " ".join(["x", *five_edits[1:]])),
        *[(3, "!! ".join(item * 2).upper())] * 2,
        (4, " ".join([*filler, *long_item[:700], *long_item[800:]])),
        (5, None),
        (6, ""),
        (None, "just two words"),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "matches", "contaminated"
    )
    benchmark_df = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    result = find_contamination(edge_case_df, benchmark_df, block_bytes=block_bytes)
    actual = sorted(
        (row.doc_id, row.matches) for row in result.filter("contaminated").collect()
    )
    assert actual == [
        (1, [(1, 5, 21), (5, 5, 21)]),
        *[(3, [(1, 0, 20), (5, 0, 20)])] * 2,
        (4, [(None, 100, 201_400)]),
    ]
    assert_conflicting_columns_preserved(result)
    decontaminated_df = drop_contaminated(edge_case_df, benchmark_df)
    assert rows(decontaminated_df, "doc_id", "matches") == [
        (doc_id, "mine") for doc_id in (None, 2, 5, 6)
    ]


def test_handles_empty_benchmark_or_documents(spark):
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "a b c")])
    empty_df = table(spark, BENCHMARK_SCHEMA, [])
    assert rows(
        find_contamination(documents(spark, ["a b c"]), empty_df), "contaminated"
    ) == [(False,)]
    assert (
        rows(find_contamination(documents(spark, []), benchmark_df), "contaminated")
        == []
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table_name, id_column):
        texts = rows(queries.read_table(spark, sample, table_name), id_column, "text")
        return [
            (row_id, b" ".join(normalized_words(text.encode())))
            for row_id, text in texts
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id,)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        if any(item in text for _, item in items)
    ]
    assert (
        expected
        and rows(
            queries.benchmark_contamination(spark, sample).filter("contaminated"),
            "doc_id",
        )
        == expected
    )
