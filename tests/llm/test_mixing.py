import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import queries
from unstick.llm.mixing import Mixture, mix_sources, plan_mixture, compute_source_rates

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_sized_documents(spark, source_sizes):
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, "w " * size, source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
    )


def test_redistributes_excess_until_no_source_exceeds_repeat_cap(spark):
    # Weights are assigned in code point order: B=5, a=2, é=1, null=5. B and é hit the repeat cap immediately;
    # source a hits it only after their excess is redistributed.
    docs = make_sized_documents(spark, {None: 900, "é": 30, "a": 60, "B": 10})
    targets = dict(
        rows(compute_source_rates(docs, Mixture((5, 2, 1))), "source", "target")
    )
    assert targets == pytest.approx({"B": 30, "a": 180, "é": 90, None: 700})


def test_named_weights_with_unreachable_budget(spark):
    rates_df = compute_source_rates(
        make_sized_documents(spark, {None: 1, "a": 2, "unnamed": 50}),
        Mixture({"a": 1, None: 1}, max_repeats=2),
    )
    assert rows(rates_df) == [
        (None, 1, 2.0, 2.0),
        ("a", 2, 4.0, 2.0),
        ("unnamed", 50, 0.0, 0.0),
    ]


def test_sampling_approximates_source_targets_and_is_deterministic(
    spark, many_partitions
):
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "string(id) text", "if(id % 3 = 0, 'small', 'large') source"
    )
    mixture = Mixture({"small": 3, "large": 1})
    token_count = F.col("doc_id") % 10
    plan_df = plan_mixture(docs, mixture, token_count)
    totals_df = plan_df.groupBy("source").agg(
        F.sum(token_count * F.col("copies")), F.min("copies"), F.max("copies")
    )
    expected_totals = [
        ("large", pytest.approx(33_750, rel=0.03), 0, 1),
        ("small", pytest.approx(101_250, rel=0.01), 2, 3),
    ]
    assert rows(totals_df) == expected_totals
    expected_copies = [
        (doc_id, copy)
        for doc_id, count in rows(plan_df, "doc_id", "copies")
        for copy in range(count)
    ]
    assert (
        rows(mix_sources(docs.repartition(5), mixture, token_count), "doc_id", "copy")
        == expected_copies
    )


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, "silent"),
        (2, "", "a"),
        *[(None, "x\ty\xa0z", "a")] * 2,
        (3, "w " * 500_000, None),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "rate", "Copies", "copy", "weight"
    )
    mixed_df = mix_sources(edge_case_df, Mixture([1], budget=3))
    expected = {(2, 4): 3, (None, 4): 6, (3, 500_000): 3}
    assert row_counts(mixed_df, "doc_id", "source_size") == expected
    assert_conflicting_columns_preserved(mixed_df)


def test_handles_empty_input(spark):
    assert rows(mix_sources(make_sized_documents(spark, {}), Mixture((5, 2, 1)))) == []


def test_query_allocates_full_word_budget_without_python_udfs(spark, sample, capsys):
    mixture_df = queries.source_mixture(spark, sample)
    mixture_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Exchange hashpartitioning", capsys.readouterr().out
    )
    source_totals = rows(
        mixture_df.groupBy("source", "source_size", "target").agg(F.sum("size"))
    )
    assert all(
        size == total_size and target <= 3 * size
        for _, size, target, total_size in source_totals
    )
    assert sum(row[2] for row in source_totals) == pytest.approx(
        sum(row[1] for row in source_totals)
    )
    assert mixture_df.where(
        "taken > 3 * size OR abs(taken - size * target / source_size) > size"
    ).isEmpty()
