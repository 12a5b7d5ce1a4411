"""Split a resend queue into the runs that repeated, capped sweeps would send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.operators.backlog import SEND_ORDER
from unstick.operators.joins import lookup
from unstick.operators.ordered import repeat_rows, with_row_offsets
from unstick.sources.workspace import materialize


def split_into_runs(queue: DataFrame, max_sends: int) -> DataFrame:
    """Return the rows of one branch's queue that would be sent, each with its `run_number`.

    Marking ids as resent only removes them, so the queue order is stable and an id's rows stay contiguous.
    Each run takes the next `max_sends` rows. If it ends partway through an id, that id's remaining rows are marked
    without being sent, and the next run starts after them. The runs can thus be computed without repeating the sweep.
    """
    if max_sends == 0:
        return queue.limit(0).withColumn("run_number", F.lit(1))
    indexed = materialize(
        repeat_rows(with_row_offsets(queue, ["branch"], SEND_ORDER)).selectExpr(
            *queue.columns, "rows_before + copy AS position"
        )
    )
    entity_ends = indexed.groupBy("entity_id").agg(
        F.expr("max(position) + 1 AS next_start")
    )
    jumps = lookup(indexed, entity_ends, ["entity_id"]).selectExpr(
        f"position + 1 - {max_sends} AS start", "next_start"
    )
    max_runs = -(-indexed.count() // max_sends)
    starts = _find_run_starts(jumps.filter("start >= 0"), max_runs)
    run_offsets = repeat_rows(
        starts.withColumn("copies", F.lit(max_sends).cast("bigint"))
    )
    # Force a sort-merge join: Spark would size this side from `starts` and broadcast it, but it has one row per send.
    run_positions = run_offsets.selectExpr(
        "start + copy AS position", "run_number"
    ).hint("merge")
    return indexed.join(run_positions, "position").drop("position")


def _find_run_starts(jumps: DataFrame, max_runs: int) -> DataFrame:
    """Follow the (start, next_start) pointers from position 0 and return (start, run_number).

    Uses pointer jumping: each iteration doubles both the jump length and the number of known starts, so a million
    runs take twenty iterations.
    """
    starts = jumps.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS start", "1 AS run_number"
    )
    jump_length = 1
    while jump_length < max_runs:
        jumps = materialize(jumps)
        next_starts = starts.join(jumps, "start").selectExpr(
            "next_start", f"run_number + {jump_length}"
        )
        starts = materialize(starts.union(next_starts))
        first_jumps = jumps.selectExpr("start AS origin", "next_start AS start")
        jumps = lookup(first_jumps, jumps, ["start"], "inner").selectExpr(
            "origin AS start", "next_start"
        )
        jump_length *= 2
    return starts
