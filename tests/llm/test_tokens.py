import os
from base64 import b64decode
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import queries
from unstick.llm.tokens import SentencePieceTokenCounter, count_merges, count_tokens


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def counter(model):
    return SentencePieceTokenCounter(model.read_bytes())


def test_count_merges_prefers_lowest_rank_then_leftmost_pair():
    assert count_merges("abcd", {"bc": 1, "ab": 2, "cd": 3}.get) == 1
    assert count_merges("abcd", {"bc": 1, "ab": 1, "cd": 3}.get) == 2
    assert count_merges("aaaaa", {"aa": 1, "aaaa": 2}.get) == 3
    assert count_merges("a", {}.get) == count_merges("", {}.get) == 0


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\n\r\0the.;=-<s>é😀", max_size=60), max_size=5
    )
)
def test_counts_match_sentencepiece_on_arbitrary_text(counter, library, texts):
    assert counter([text.encode() for text in texts]).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_count_tokens_handles_edge_cases(spark, model, library):
    texts = [
        None,
        "",
        " " * 41,
        "<s> x </s><unk><0x41>",
        "the" * 70_000,
        " ".join(generate_text(0, 200_000)),
    ]
    records = [*enumerate(texts), *[(None, "a b c")] * 2, (1, "a b c d")]
    result_df = count_tokens(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records), "n_tokens"),
        model,
        limit=3,
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in records
    ]
    assert row_counts(
        result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter((*row, row[2] > 3) for row in expected_sizes)
    assert_conflicting_columns_preserved(result_df.drop("n_tokens", "over_limit"))


def test_byte_level_bpe_counts_match_tiktoken(spark, model, sample):
    path = model.with_name("byte_bpe_50k.tiktoken")
    pattern = r"'s| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    documents_df = queries.read_table(spark, sample, "documents").select(
        "doc_id", "text"
    )
    result_df = count_tokens(
        documents_df.union(documents(spark, [None, "it's  😀\n\n"])),
        path,
        split_pattern=pattern,
    )
    assert all(
        n_tokens == len(encoding.encode_ordinary(text or ""))
        for text, n_tokens in row_counts(result_df, "text", "n_tokens")
    )


def test_empty_input_returns_no_rows(spark, model):
    assert rows(count_tokens(documents(spark, []), model)) == []


def test_token_counts_query_matches_sentencepiece_on_sample(spark, sample, library):
    records = rows(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    expected_sizes = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in records
    ]
    assert rows(queries.token_counts(spark, sample)) == [
        (*row, row[2] > 4096) for row in expected_sizes
    ]
