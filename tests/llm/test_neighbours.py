import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import rows
from unstick.llm import neighbours, queries
from unstick.llm.kdtree import KdTree
from unstick.llm.neighbours import SearchSettings, measure_recall, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall_against_brute_force(result, vectors, query_ids, k):
    actual, hits = rows(result), 0
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        _, _, neighbour_ids, scores = zip(*actual[i * k : (i + 1) * k])
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        ranking = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_id
        ]
        assert list(neighbour_ids) == [
            vec_id for vec_id in ranking if vec_id in neighbour_ids
        ]
        assert scores == pytest.approx(exact_scores[list(neighbour_ids)], abs=1e-8)
        hits += len(set(neighbour_ids) & set(ranking[:k]))
    return hits / len(actual)


def search(spark, vectors, k, **settings):
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    return nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), k, SearchSettings(**settings)
    )


@pytest.mark.parametrize("reach", [0.5, 4, np.inf])
def test_kdtree_returns_points_within_radius_sorted_by_distance(reach):
    points = np.random.default_rng(0).normal(size=(1_000, 3))
    squared_distances = ((points - points[0]) ** 2).sum(axis=1)
    actual = np.concatenate(
        list(KdTree(points, 7).nearest_first(points[0], lambda: reach, 16))
    )
    assert actual.tolist() == [
        i for i in squared_distances.argsort() if squared_distances[i] <= reach
    ]


def test_query_recall_on_sample_data(spark, data_dir):
    sf_dir = data_dir / "sf0.1"
    arrow_table = (
        queries.read_table(spark, sf_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    vectors = np.array(arrow_table["embedding"].to_pylist())
    result = queries.embedding_neighbours(spark, sf_dir)
    recall = recall_against_brute_force(result, vectors, range(0, len(vectors), 20), 20)
    assert recall >= 0.95
    embeddings_df = queries.read_table(spark, sf_dir, "embeddings")
    assert measure_recall(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ) == pytest.approx(recall)


def test_recall_with_varying_norms_and_duplicate_vectors(spark, many_partitions):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.7, (3_000, 1))
    vectors[::3] = vectors[0] * 4
    result = search(
        spark, vectors, 10, block_rows=300, sample_rows=500, task_queries=20
    )
    assert recall_against_brute_force(result, vectors, range(0, 3_000, 50), 10) >= 0.95


def test_queries_on_clustered_vectors_visit_few_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(97, 32))[np.arange(8_000) % 97] + 0.05 * rng.normal(
        size=(8_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    visit_counts = []
    original_visit = neighbours._Index._visit
    monkeypatch.setattr(
        neighbours._Index,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    result = search(spark, vectors, 5, block_rows=250)
    assert recall_against_brute_force(result, vectors, range(0, 8_000, 50), 5) >= 0.95
    assert sum(visit_counts) < 0.15 * 160 * 32


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    records = [*enumerate(invalid_vectors, 20), (None, [9.0, 9.0])]
    records += [
        (0, [1.0, 0.0]),
        (3, [2.0]),
        *[(2, [2.0, 5.0, 1.0])] * 2,
        (1, [-1.0, 0.0]),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, records), "id", "vector", "score", "rank"
    )
    actual = rows(
        nearest_neighbours(
            edge_case_df,
            edge_case_df.filter("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL"),
        )
    )
    assert actual == [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -1.0)]


def test_returns_no_rows_for_empty_index_empty_queries_or_only_self_match(spark):
    single_row_df = table(spark, VECTORS_SCHEMA, [(0, [1.0])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    for index_df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result = nearest_neighbours(index_df, query_df)
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert rows(result) == []
