"""Approximate nearest neighbour search using random projections, a kd-tree and chi-squared early termination.

An extra coordinate maps all vectors onto a sphere, reducing maximum inner product search to nearest neighbour search.
After a Gaussian projection to m dimensions, a squared distance is the true one times a chi-squared variable with m
degrees of freedom. The search therefore verifies candidates in order of projected distance, and stops once a vector
as near as the k-th best would have been visited with high probability (Sun et al., "SRS", VLDB 2014).

The top levels of the kd-tree partition the rows into cells, and each task builds a local tree for one block of a cell.
A query searches a block of its own cell first, and then only the blocks that lie within its search radius.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unstick.llm.chi_squared import chi_squared_quantile
from unstick.llm.columns import bounded_sample
from unstick.llm.kdtree import KdTree, box_distances
from unstick.operators.joins import lookup
from unstick.sources.workspace import materialize

_LEAF_SIZE = 256
_VERIFY_BATCH_SIZE = 1024
_MIN_SAMPLE_PER_CELL = 16

# Rounding must not push a duplicate of the k-th best outside the search radius, or ties could go to the wrong id.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Recall and performance settings for nearest neighbour search.

    Each true neighbour is found with probability at least `confidence`, regardless of the data. A confidence of 1
    disables early termination, giving a brute-force search. The other settings affect cost. `sample_rows` caps the
    sample used to fit the top levels of the tree; every row is still indexed. A task holds about `block_rows` vectors
    and `task_queries` queries.
    """

    confidence: float = 0.98
    dimensions: int = 8
    sample_rows: int = 65_536
    block_rows: int = 8_192
    task_queries: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not 0.5 <= self.confidence <= 1:
            raise ValueError("confidence must lie between 0.5 and 1")
        if (
            min(self.dimensions, self.sample_rows, self.block_rows, self.task_queries)
            < 1
        ):
            raise ValueError(
                "dimensions, sample_rows, block_rows and task_queries must be positive"
            )


@dataclass(frozen=True, eq=False)
class _Projection:
    """Maps vectors onto the unit sphere and projects them. `longest` is the maximum norm of the indexed vectors."""

    matrix: np.ndarray
    longest: float
    quantile: float

    def dense(self, vectors: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(vectors).to_numpy()
        dense = np.zeros((len(vectors), len(self.matrix) - 1))
        dense[np.arange(dense.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return dense

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.c_[scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, score: float, query_norm: float) -> float:
        """Return the squared search radius in projected space. A row with this score is unlikely to lie outside it."""
        return self.quantile * (
            2 - 2 * score / (query_norm * self.longest) + _ROUNDING_TOLERANCE
        )


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the top `count` rows by inner product for each query, as (query_id, 1-based rank, id, score).

    Scores are exact, in double precision, and ties go to the lower id. A query never matches its own id, and gets
    all candidates if there are fewer than `count`. Rows and queries are skipped if their id is null, or their vector
    is null, empty, zero or has a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows are
    separate candidates, and duplicate queries each get their own results. Other columns are ignored. The result is
    empty if either input is empty.
    """
    if count < 1:
        raise ValueError("count must be positive")
    df, queries = (
        _filter_valid_vectors(input_df, id_column, vector) for input_df in (df, queries)
    )
    total, max_norm, max_dim = df.selectExpr(
        "count(*)", "sqrt(max(squares))", "max(size(vector))"
    ).first()
    if not total:
        return df.selectExpr(
            "id AS query_id", "1 AS rank", f"id AS `{id_column}`", "squares AS score"
        )
    max_dim = max(max_dim, queries.selectExpr("max(size(vector))").first()[0] or 0)
    matrix = np.random.default_rng(settings.seed).standard_normal(
        (max_dim + 1, settings.dimensions)
    )
    projection = _Projection(
        matrix, max_norm, chi_squared_quantile(settings.confidence, settings.dimensions)
    )
    candidates_df = _Index(df, total, projection, settings).search(queries, count)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked_df.filter(F.col("rank") <= count)


def measure_recall(
    df: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: SearchSettings = SearchSettings(),
    **columns: str,
) -> float | None:
    """Return the recall of `nearest_neighbours` against brute-force search, or None if there are no neighbours."""
    exact_df, approx_df = (
        nearest_neighbours(df, queries, count, run_settings, **columns).drop("score")
        for run_settings in (replace(settings, confidence=1), settings)
    )
    retrieved_df = approx_df.drop("rank").distinct()
    joined_df = exact_df.join(
        retrieved_df.withColumn("is_found", F.lit(1)), retrieved_df.columns, "left"
    )
    return joined_df.agg(F.avg(F.zeroifnull("is_found"))).first()[0]


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    norm_sq = F.expr(
        "aggregate(vector, 0D, (total, part) -> total + double(part) * double(part))"
    )
    vectors_df = df.select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector")
    ).withColumn("squares", norm_sq)
    return vectors_df.filter(
        "id IS NOT NULL AND squares > 0 AND squares < double('inf')"
    )


class _Index:
    """Vector index partitioned into blocks. Cells skewed by duplicate vectors are salted across several blocks."""

    def __init__(
        self,
        df: DataFrame,
        total: int,
        projection: _Projection,
        settings: SearchSettings,
    ):
        self._projection = projection
        self._task_queries = settings.task_queries
        point = _points(projection, projection.of_rows)
        salt = F.xxhash64(F.monotonically_increasing_id())
        projected_df = materialize(
            df.select("id", "vector", point.alias("point"), salt.alias("salt"))
        )
        sample_df = bounded_sample(
            projected_df.select("point", "salt"), F.col("salt"), settings.sample_rows
        )
        sample = _to_matrix(sample_df.toArrow()["point"])
        samples_per_cell = max(
            len(sample) * settings.block_rows / total, _MIN_SAMPLE_PER_CELL
        )
        self._cell = _cell_id(KdTree(sample, samples_per_cell).locator())

        # The sample size bounds the number of cells, so their sizes and bounding boxes can be collected and broadcast.
        index_df = projected_df.withColumn("cell", self._cell)
        bounds = {
            name: F.array(
                *(agg_fn(F.col("point")[axis]) for axis in range(settings.dimensions))
            ).alias(name)
            for name, agg_fn in (("low", F.min), ("high", F.max))
        }
        num_blocks = F.ceil(F.count("*") / settings.block_rows).alias("parts")
        cells = index_df.groupBy("cell").agg(num_blocks, *bounds.values()).toArrow()
        self._boxes = (
            cells["cell"].to_numpy(),
            _to_matrix(cells["low"]),
            _to_matrix(cells["high"]),
        )
        self._parts = F.broadcast(
            df.sparkSession.createDataFrame(cells.select(["cell", "parts"]))
        )
        self._rows = index_df.join(self._parts, "cell").selectExpr(
            "id", "vector", "cell", "pmod(salt, parts) AS part"
        )

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return per-block candidates as (query, query_id, id, score), from which each query's top `count` is taken."""
        projection, (cells, low, high) = self._projection, self._boxes

        def find_cells_within_radius(
            vectors: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            dense = projection.dense(vectors)
            squared_radii = projection.reach(
                min_scores.to_numpy(), np.linalg.norm(dense, axis=1)
            )
            probes = zip(projection.of_queries(dense), squared_radii)
            return pa.array(
                [cells[box_distances(low, high, pt) <= r_sq] for pt, r_sq in probes],
                pa.list_(pa.int64()),
            )

        points_df = queries.withColumn(
            "point", _points(projection, projection.of_queries)
        ).withColumn("cell", self._cell)
        assigned_df = materialize(
            points_df.join(self._parts, "cell", "left").selectExpr(
                "monotonically_increasing_id() AS query",
                "id AS query_id",
                "vector",
                "cell",
                "pmod(xxhash64(id), coalesce(parts, 1)) AS part",
            )
        )
        first_pass_df = materialize(
            self._visit(assigned_df.withColumn("floor", F.lit(-np.inf)), count)
        )
        cutoffs_df = first_pass_df.groupBy("query").agg(
            F.when(F.count("*") == count, F.min("score")).alias("floor")
        )
        targets_df = materialize(
            assigned_df.join(cutoffs_df, "query", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(-np.inf)))
            .withColumn(
                "cells",
                F.arrow_udf(find_cells_within_radius, "array<long>")("vector", "floor"),
            )
        )
        probes_df = (
            targets_df.selectExpr(
                "query",
                "query_id",
                "vector",
                "floor",
                "(cell, part) AS home",
                "explode(cells) AS cell",
            )
            .join(self._parts, "cell")
            .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
            .filter("(cell, part) <> home")
            .drop("home", "parts")
        )
        return first_pass_df.union(self._visit(probes_df, count))

    def _visit(self, probes: DataFrame, count: int) -> DataFrame:
        """Cogroup queries with their (cell, part) block and search it. Blocks are replicated per batch of queries."""
        projection = self._projection
        keys = ["cell", "part"]
        batches = materialize(
            probes.groupBy(*keys).agg(
                F.ceil(F.count("*") / self._task_queries).alias("waves")
            )
        )
        query_df = lookup(probes, batches, keys).withColumn(
            "wave", F.expr("pmod(xxhash64(query), waves)")
        )
        data_df = lookup(self._rows, batches, keys, "inner").withColumn(
            "wave", F.expr("explode(sequence(0, waves - 1))")
        )

        def search_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _search_block(queries, rows, projection, count)

        schema = f"query long, query_id {dict(probes.dtypes)['query_id']}, id {dict(data_df.dtypes)['id']}, score double"
        left, right = (
            df.drop("waves").groupBy(*keys, "wave") for df in (query_df, data_df)
        )
        return left.cogroup(right).applyInArrow(search_block, schema)


def _search_block(
    queries: pa.Table, rows: pa.Table, projection: _Projection, count: int
) -> pa.Table:
    """Return each query's top rows in one block, excluding scores below its cutoff (`floor`) from the first pass."""
    query_indices, row_indices, scores = [], [], []
    if len(queries) and len(rows):
        rows = rows.sort_by("id")
        block = _Block(
            rows["id"].to_numpy(), projection.dense(rows["vector"]), projection
        )
        probes = zip(
            projection.dense(queries["vector"]),
            queries["query_id"].to_numpy(),
            queries["floor"].to_numpy(),
        )
        for query_index, (query, query_id, min_score) in enumerate(probes):
            top_k, top_scores = block.search(query, query_id, min_score, count)
            query_indices += [query_index] * len(top_k)
            row_indices += top_k.tolist()
            scores += top_scores.tolist()
    result = queries.select(["query", "query_id"]).take(
        np.array(query_indices, np.int64)
    )
    result = result.append_column(
        "id", rows["id"].take(np.array(row_indices, np.int64))
    )
    return result.append_column("score", pa.array(scores, pa.float64()))


class _Block:
    """Vectors sorted by id, with a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: _Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(projection.of_rows(vectors), _LEAF_SIZE)
        self._rough = (vectors / projection.longest).astype(np.float32)
        self._rough_error = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def search(
        self, query: np.ndarray, query_id: object, min_score: float, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k indices and scores, with early termination. `min_score` rises with the k-th best score."""
        projection = self._projection
        norm = np.linalg.norm(query)
        point = projection.of_queries(query[None])[0]
        query_f32 = (query / norm).astype(np.float32)
        top_k, scores = np.zeros(0, np.int64), np.zeros(0)
        for batch in self._tree.nearest_first(
            point, lambda: projection.reach(min_score, norm), _VERIFY_BATCH_SIZE
        ):
            # Prefilter in float32, discarding rows that fall below the cutoff by more than the rounding error.
            approx_cutoff = min_score / (norm * projection.longest) - self._rough_error
            candidates = batch[
                self._rough.take(batch, axis=0) @ query_f32 >= approx_cutoff
            ]
            if candidates.size:
                # Unlike a matrix product, einsum sums every row in the same order, so duplicates tie exactly.
                exact = np.einsum("ij,j->i", self._vectors[candidates], query)
                mask = (exact >= min_score) & (self._ids[candidates] != query_id)
                top_k = np.concatenate([top_k, candidates[mask]])
                scores = np.concatenate([scores, exact[mask]])
                order = np.lexsort((top_k, -scores))[:count]
                top_k, scores = top_k[order], scores[order]
                min_score = scores[-1] if len(top_k) == count else min_score
        return top_k, scores


def _points(
    projection: _Projection, project: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return the projection of the `vector` column."""

    def project_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(project(projection.dense(vectors))), pa.list_(pa.float64())
        )

    return F.arrow_udf(project_batch, "array<double>")("vector")


def _cell_id(locate: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return the kd-tree cell id for the `point` column."""

    def assign_cells(points: pa.Array) -> pa.Array:
        return pa.array(locate(_to_matrix(points)))

    return F.arrow_udf(assign_cells, "long").asNondeterministic()("point")


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
