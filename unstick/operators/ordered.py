"""Skew-aware ordered operations: running totals, neighbouring values and row positions.

A window partitioned by tax number sends the placeholder number's whole history to a single task. Here only
non-skewed keys use such a window. Rows with hot keys are range-partitioned into equal-sized slices, each
slice is processed independently, and one summary row per slice carries the result across slice boundaries.

The task count scales with the row count, so per-task memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unstick.operators.joins import lookup
from unstick.operators.sketches import MIN_SUPPORTED_SHARE, find_frequent_values
from unstick.sources.workspace import materialize, get_shuffle_partitions

# A top-k merges k rows from every partition in one final task, so it is used only up to this many rows in total.
TOP_K_LIMIT = 200_000

# A task buffers its rows once per aggregate and sort, using about twenty times their shuffle size in total.
# Adaptive execution sees only the shuffle size, so these tasks are sized by row count instead.
ROWS_PER_TASK = 250_000

# Rows are replicated without a shuffle up to the first limit, and otherwise in chunks of the second.
_COPIES_IN_PLACE = 100
_COPIES_PER_CHUNK = 10_000

# Sampling fraction for hot key detection, and the minimum number of times a hot key must occur in the sample.
_SAMPLE_SHARE = 0.01
_MIN_SIGHTINGS = 5

_MERGE = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """`F.min`, `F.max` or `F.sum` of a value over the rows preceding or following the current row."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    direction: Callable[[Column], Column]

    def over(
        self, value: Column | str, partition: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Following rows are aggregated by reversing the sort; an unbounded following frame would take quadratic time.
        window = Window.partitionBy(*partition).orderBy(
            *(self.direction(F.expr(term)) for term in order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def before(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> RunningAggregate:
    """Define an aggregate over a key's rows strictly before the current row; it is null if there are none."""
    return RunningAggregate(aggregate, value, F.asc)


def after(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> RunningAggregate:
    """Define an aggregate over a key's rows strictly after the current row; it is null if there are none."""
    return RunningAggregate(aggregate, value, F.desc)


@dataclass(frozen=True, eq=False)
class GroupedAggregates:
    """The `F.min`, `F.max` or `F.sum` aggregates in `of`, grouped by the key and the columns in `by`."""

    by: Mapping[str, Column]
    of: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]

    def within(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        groups = rows.groupBy(
            *key, *(value.alias(name) for name, value in self.by.items())
        )
        return groups.agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in self.of.items()
            )
        )

    def across_slices(
        self, rows: DataFrame, key: Sequence[str], partition_args: Sequence[int]
    ) -> DataFrame:
        # Pre-aggregate each slice so that a group of any size shuffles only one row per slice.
        partials = self.within(rows, [*key, "_slice"])
        group_keys = [*key, *self.by]
        merge_exprs = (
            aggregate(name).alias(name) for name, (aggregate, _) in self.of.items()
        )
        return (
            partials.repartition(*partition_args, *group_keys)
            .groupBy(*group_keys)
            .agg(*merge_exprs)
        )


def with_running(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    collapse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    *,
    totals: GroupedAggregates | None = None,
    in_key_ranges: bool = False,
    finish_ordinary: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    finish_hot: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `key`, ordered ascending by the SQL expressions in `order`.

    Rows must be unique by key and order. If they are not, pass an aggregation that deduplicates them as
    `collapse`; it then shares the window's shuffle. Null keys are grouped like any other value. `rows` is read
    up to four times, so it should be little more than a scan.

    If `totals` is given, those aggregates are returned instead of the rows. They may use the running aggregates and are
    computed in the same tasks, whereas grouping the result would shuffle it into tasks that grow with the table.

    `finish_ordinary` post-processes non-skewed keys while each is still in one partition, so its windows need no
    shuffle. `in_key_ranges` range-partitions those keys, which reads `rows` once more.
    `finish_hot` must produce the same columns for hot keys, without moving a whole key into one partition.
    """
    size = rows.count()
    is_hot, hot_size = _detect_hot_keys(rows, key, size)

    def apply_window(non_skewed: DataFrame) -> DataFrame:
        window_exprs = {
            name: running.over(running.value, key, order)
            for name, running in columns.items()
        }
        repartition = (
            non_skewed.repartitionByRange if in_key_ranges else non_skewed.repartition
        )
        windowed = collapse(
            repartition(*partition_count_args(rows, size), *key)
        ).withColumns(window_exprs)
        return finish_ordinary(totals.within(windowed, key) if totals else windowed)

    if is_hot is None:
        return apply_window(rows)
    hot = with_running_range_partitioned(
        collapse(rows.filter(is_hot)), key, order, hot_size, totals=totals, **columns
    )
    return apply_window(rows.filter(~is_hot)).unionByName(finish_hot(hot))


def partition_count_args(rows: DataFrame, size: int) -> list[int]:
    """Return the partition count argument for repartitioning `size` rows, or [] if one task per core is enough."""
    num_tasks = ceil(size / ROWS_PER_TASK)
    return (
        [num_tasks]
        if num_tasks
        > min(
            get_shuffle_partitions(rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        else []
    )


def _detect_hot_keys(
    rows: DataFrame, key: Sequence[str], size: int
) -> tuple[Column | None, int]:
    """Return a predicate for keys too large for one partition (None if there are none) and their estimated row count.

    There are at most twice as many hot keys as partitions. Sampling only selects between two exact methods.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    sample = rows.selectExpr(f"{key_hash} AS key_hash").sample(_SAMPLE_SHARE, seed=0)
    num_partitions = max(
        [get_shuffle_partitions(rows), *partition_count_args(rows, size)]
    )
    frequent_keys = find_frequent_values(
        sample, "key_hash", max(1 / num_partitions, MIN_SUPPORTED_SHARE)
    )
    hot_keys = frequent_keys.filter(F.col("estimate") >= _MIN_SIGHTINGS).collect()
    is_hot = (
        F.expr(f"{key_hash} IN ({', '.join(f'{row.value}L' for row in hot_keys)})")
        if hot_keys
        else None
    )
    return is_hot, round(sum(row.estimate for row in hot_keys) / _SAMPLE_SHARE)


def with_running_range_partitioned(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    expected_rows: int = 0,
    *,
    totals: GroupedAggregates | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like `with_running`, for low-cardinality keys. An empty key treats all rows as one group.

    `expected_rows` determines the number of slices. If it is omitted, Spark chooses.
    """
    if not key:
        keyed = rows.withColumn("_all", F.lit(0))
        return with_running_range_partitioned(
            keyed, ["_all"], order, expected_rows, totals=totals, **columns
        ).drop("_all")
    partition_args = partition_count_args(rows, expected_rows)
    partitioned = _range_partition(rows, [*key, *order], partition_args)
    slice_key = [*key, "_slice"]

    # Each slice boundary splits at most one key, so the broadcast summary has at most keys + slices rows.
    summaries = partitioned.groupBy(*slice_key).agg(
        *(
            running.aggregate(running.value).alias(name)
            for name, running in columns.items()
        )
    )
    carryover = summaries.select(
        *slice_key,
        *(
            running.over(name, key, ["_slice"]).alias(f"_carried_{name}")
            for name, running in columns.items()
        ),
    )
    repartitioned = (
        partitioned.repartitionById(*partition_args, "_slice")
        if partition_args
        else partitioned
    )
    windowed = lookup(
        repartitioned, F.broadcast(carryover), slice_key, nulls_match=True
    ).select(
        *partitioned.columns,
        *(
            _MERGE[running.aggregate](
                F.col(f"_carried_{name}"), running.over(running.value, slice_key, order)
            ).alias(name)
            for name, running in columns.items()
        ),
    )
    return (
        totals.across_slices(windowed, key, partition_args)
        if totals
        else windowed.drop("_slice")
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, with a zero-based index in `copy`. The inverse of `count_copies`.

    Large counts are split into chunks that are distributed across the cluster before they are exploded.
    """
    unchunked = rows.filter(f"copies BETWEEN 1 AND {_COPIES_IN_PLACE}").selectExpr(
        "*", "0L AS _chunk"
    )
    chunked = rows.filter(f"copies > {_COPIES_IN_PLACE}").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L)) AS _chunk"
    )
    # The partition count is explicit because adaptive execution would coalesce the small chunk partitions.
    return (
        unchunked.union(
            chunked.repartition(get_shuffle_partitions(rows), *chunked.columns)
        )
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least(_chunk + {_COPIES_PER_CHUNK}, copies) - 1)) AS copy",
        )
        .drop("_chunk", "copies")
    )


def with_row_offsets(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the distinct rows with `copies` and `rows_before`, the number of preceding rows with the same key.

    The key must have low cardinality, and rows that tie on key and order must be exact duplicates.
    """
    offsets = with_running_range_partitioned(
        count_copies(rows), key, order, rows_before=before(F.sum, "copies")
    )
    return offsets.fillna({"rows_before": 0})


def take_first_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first `count` rows in `order`, for any size of `count`. Tied rows must be exact duplicates."""
    if count * get_shuffle_partitions(rows) <= TOP_K_LIMIT:
        # The result is already one partition, but coalesce(1) stops a later write from turning this into a full sort.
        return rows.orderBy(*map(F.expr, order)).limit(count).coalesce(1)
    partitioned = _range_partition(count_copies(rows), order)
    # Only the boundary slice needs sorting: earlier slices are kept in full and later ones are dropped.
    for slice_id, size in sorted(
        partitioned.groupBy("_slice").agg(F.sum("copies")).collect()
    ):
        if size > count:
            capped_copies = F.least(
                "copies",
                count
                - F.zeroifnull(
                    before(F.sum, "copies").over("copies", ["_slice"], order)
                ),
            )
            boundary = materialize(
                partitioned.filter(f"_slice = {slice_id}")
                .withColumn("copies", capped_copies)
                .filter("copies > 0")
            )
            partitioned = partitioned.filter(f"_slice < {slice_id}").union(boundary)
            break
        count -= size
    return repeat_rows(partitioned).select(*rows.columns)


def _range_partition(
    rows: DataFrame, order: Sequence[str], partition_args: Sequence[int] = ()
) -> DataFrame:
    """Range-partition rows by `order` and add the partition id as `_slice`."""
    partitioned = rows.repartitionByRange(*partition_args, *map(F.expr, order))
    # Range bounds are resampled on every evaluation, so materialize the slices before they are read twice.
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
