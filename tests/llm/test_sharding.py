from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import queries
from unstick.llm.sharding import assign_shards, rendezvous_shard


def count_shard_moves(spark, old_shards, new_shards):
    shard_columns = (
        rendezvous_shard(F.col("id"), weights).alias(f"s{n}")
        for n, weights in enumerate([old_shards, new_shards])
    )
    return row_counts(spark.range(40_000).select(*shard_columns))


def assert_contiguous_slots(result):
    shard_slots = rows(result, "shard", "slot")
    assert shard_slots == [
        (shard, n)
        for shard, size in Counter(shard for shard, _ in shard_slots).items()
        for n in range(size)
    ]


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    move_counts = {
        pair: count
        for pair, count in count_shard_moves(spark, 9, 10).items()
        if pair[0] != pair[1]
    }
    assert {new_shard for _, new_shard in move_counts} == {9}
    assert sum(move_counts.values()) == pytest.approx(4_000, rel=0.06)


def test_shard_sizes_follow_weights_and_only_drained_shard_loses_keys(spark):
    actual = count_shard_moves(spark, [1, 2, 5], [1, 0, 5])
    assert actual == pytest.approx(
        {(0, 0): 5_000, (1, 0): 1_667, (1, 2): 8_333, (2, 2): 25_000}, rel=0.07
    )


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), shards)


def test_hot_keys_are_split_across_tasks_without_changing_slots(spark, many_partitions):
    skewed_df = spark.range(90_000).selectExpr(
        "array(NULL, 7, id)[int(id % 3)] doc_id", "if(id % 3 = 1, 0, id) AS text"
    )
    split_table = (
        assign_shards(skewed_df, 5, task_rows=1_000)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert max(Counter(split_table["task"].to_pylist()).values()) <= 20_000
    unsplit_df = assign_shards(skewed_df.repartition(3), 5)
    assert_contiguous_slots(unsplit_df)
    assert row_counts(
        spark.createDataFrame(split_table.drop_columns("task"))
    ) == row_counts(unsplit_df)


@pytest.mark.parametrize("task_rows", [1, 100])
def test_handles_edge_case_rows(spark, task_rows):
    records = [
        (None, None),
        (None, ""),
        (1, "x" * 2_000_000),
        *[(2, "twin")] * 3,
        (2, None),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "shard", "SLOT", "position"
    )
    result = assign_shards(
        edge_case_df.withColumn("tags", F.expr("map(1, text)")), 3, task_rows=task_rows
    )
    assert row_counts(result, "doc_id", "text") == Counter(records)
    assert len(row_counts(result, "doc_id", "shard")) == 3
    assert_contiguous_slots(result)
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert rows(assign_shards(documents(spark, []), 4)) == []


def test_shard_manifest_lists_every_document(spark, stored):
    texts = [None, "", *(f"é{n}" for n in range(2_000))]
    manifest_df = queries.shard_manifest(
        spark, stored("documents", DOCUMENTS_SCHEMA, enumerate(texts))
    )
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "key")
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32", "law") == expected
    shard_pairs = row_counts(manifest_df, "shard", "grown_shard")
    assert {shard for shard, _ in shard_pairs} == set(range(40))
    assert {new_shard for shard, new_shard in shard_pairs if new_shard != shard} == {40}
    assert_contiguous_slots(manifest_df)
