"""Compare the generic operators with brute-force results on data spread over many partitions."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import row_counts, rows
from unstick.operators import components, joins, ordered
from unstick.operators.joins import many_to_many_join, lookup
from unstick.operators.ordered import (
    after,
    before,
    take_first_rows,
    repeat_rows,
    with_running,
)
from unstick.operators.overlap import count_shared_elements

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_df(spark, records, *column_names):
    columns = [
        pa.array([record[index] for record in records], pa.int64())
        for index in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, names=column_names))


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("left", False, [(None, None), (1, 10), (1, 10), (2, None)]),
        ("inner", True, [(None, 0), (1, 10), (1, 10)]),
        ("semi", False, [(1,), (1,)]),
        ("anti", False, [(None,), (2,)]),
        ("anti", True, [(2,)]),
    ],
)
def test_lookup(spark, how, nulls_match, expected):
    left_df = make_df(spark, [(1,), (1,), (2,), (None,)], "key")
    lookup_df = make_df(spark, [(1, 10), (None, 0), (0, 5)], "key", "fact")
    assert rows(lookup(left_df, lookup_df, ["key"], how, nulls_match)) == expected


@pytest.mark.parametrize("nulls_match", [False, True])
def test_tiling_preserves_join_results(spark, monkeypatch, nulls_match):
    monkeypatch.setattr(joins, "PARTNERS_PER_TILE", 3)
    left = [(key, value % 4) for key in (1, 2, 3, None) for value in range(6)]
    right = [(key, index) for index, key in enumerate([1] * 20 + [2, 4] + [None] * 7)]
    joined_df = many_to_many_join(
        make_df(spark, left, "key", "value"),
        make_df(spark, right, "key", "partner"),
        ["key"],
        nulls_match,
    )
    pairs = [
        (key, value, right_value)
        for key, value in left
        for right_key, right_value in right
        if key == right_key
    ]
    assert row_counts(joined_df) == Counter(
        pair for pair in pairs if nulls_match or pair[0] is not None
    )


def test_running_aggregates_carry_across_hot_key_slices(spark):
    rng = random.Random(0)
    keys = [1] * 2500 + [None] * 2500 + [rng.randrange(2, 300) for _ in range(1000)]
    # Use sparse values so that some slices are all null and the aggregate must carry over them.
    values = {
        step: rng.randrange(100) for step in [*range(7, 5500, 900), *range(5501, 6000)]
    }
    records = [(key, step, values.get(step)) for step, key in enumerate(keys)]
    input_df = make_df(spark, records * 2, "key", "step", "value")
    running_df = with_running(
        input_df,
        ["key"],
        ["step"],
        collapse=lambda df: df.distinct(),
        total=before(F.sum, "value"),
        highest=before(F.max, "value"),
        lowest=after(F.min, "value"),
    )
    assert running_df.inputFiles(), "the hot keys were not sliced"

    non_null_records = [record for record in records if record[2] is not None]
    expected = []
    for key, step, value in records:
        preceding = [
            other
            for other_key, other_step, other in non_null_records
            if other_key == key and other_step < step
        ]
        following = [
            other
            for other_key, other_step, other in non_null_records
            if other_key == key and other_step > step
        ]
        total = sum(preceding) if preceding else None
        expected.append(
            (
                key,
                step,
                value,
                total,
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert row_counts(running_df) == Counter(expected)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(st.none() | st.integers(0, 12), min_size=10, max_size=40),
    count=st.integers(1, 45),
)
def test_take_first_rows_above_top_k_limit(spark, monkeypatch, values, count):
    monkeypatch.setattr(ordered, "TOP_K_LIMIT", 0)
    result_df = take_first_rows(
        make_df(spark, [(value,) for value in values], "value"),
        ["value IS NULL", "value"],
        count,
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert row_counts(result_df) == Counter((value,) for value in sorted_values[:count])


def test_repeat_rows_distributes_large_copy_counts_across_tasks(spark):
    repeated_df = repeat_rows(
        make_df(spark, [(1, 200_001), (2, 0), (3, 1)], "key", "copies")
    )
    grouped = repeated_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    actual = rows(
        grouped.agg(
            F.count("*"),
            F.count_distinct("copy"),
            F.max("copy"),
            F.count_distinct("task") > 4,
        )
    )
    assert actual == [(1, 200_001, 200_001, 200_000, True), (3, 1, 1, 0, False)]


def test_connected_components_of_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(0)
    chain_edges = [(node + offset, node) for node in range(400) for offset in (0, 1)]
    star_edges = [(node, 1000) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(220)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [(5000, None), (5001, None), (None, 1000)]
    )
    merge_calls = []
    original_merge = components.merge_neighbours
    monkeypatch.setattr(
        components,
        "merge_neighbours",
        lambda *args: merge_calls.append(args) or original_merge(*args),
    )

    actual = {}
    labelled_df = components.with_component(
        make_df(spark, edges, "member", "link"), "member", "link"
    )
    for member, component in rows(labelled_df, "member", "component"):
        actual.setdefault(component, set()).add(member)

    expected = {member: frozenset([member]) for member, _ in edges}
    for link in {link for _, link in edges} - {None}:
        merged = frozenset().union(
            *(
                expected[member]
                for member, member_link in edges
                if member_link == link and member is not None
            )
        )
        expected.update(dict.fromkeys(merged, merged))
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in members for component, members in actual.items())
    assert len(merge_calls) <= 9


def test_count_shared_elements_with_hot_elements_and_repeated_owner_sets(spark):
    rng = random.Random(0)
    memberships = {(rng.randrange(25), rng.randrange(40)) for _ in range(150)}
    memberships |= {(owner, 100) for owner in range(30)}
    memberships |= {
        (owner, element) for owner in (3, 4, 5) for element in range(200, 220)
    }
    elements_by_owner = {
        owner: {
            element for element_owner, element in memberships if element_owner == owner
        }
        for owner, _ in memberships
    }

    overlap_df = count_shared_elements(
        make_df(spark, sorted(memberships), "owner", "item"),
        "owner",
        ["item"],
        tile_size=4,
    )
    pairs = [
        (a, b, len(elements_by_owner[a] & elements_by_owner[b]))
        for a, b in combinations(sorted(elements_by_owner), 2)
    ]
    assert rows(overlap_df) == [pair for pair in pairs if pair[2]]
