"""Update the retry timestamp (`program_update_date`, the "stamp") of resent ids in a staged table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.branches import BRANCHES
from unstick.functions.policy import RetryPolicy
from unstick.operators.joins import lookup
from unstick.sources.schemas import StagedTable


def sent_ids(requests: DataFrame, table: StagedTable) -> DataFrame:
    """Return the distinct `entity_id` values of a staged table for which a sweep sent requests."""
    branch_names = [branch.name for branch in BRANCHES if branch.staged is table]
    return (
        requests.filter(F.col("branch").isin(branch_names))
        .select("entity_id")
        .distinct()
    )


def get_rows_to_stamp(
    df: DataFrame, table: StagedTable, requests: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Return the rows that `apply_stamps` would update, with their original values."""
    ids = sent_ids(requests, table).toDF(table.id_column)
    return lookup(df.filter(policy.retry_due()), ids, [table.id_column], "semi")


def apply_stamps(
    df: DataFrame, table: StagedTable, requests: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Set the run timestamp on each sent id's due rows. Return the full table, with updates flagged `just_stamped`.

    Rows are matched only on id and timestamp, so the id's rows with other tax numbers, origins and statuses are
    updated too. The update is idempotent, because a stamped row is no longer due for retry.
    """
    ids = sent_ids(requests, table).selectExpr(
        f"entity_id AS {table.id_column}", "true AS just_stamped"
    )
    is_stamped = (F.col("just_stamped") & policy.retry_due()).eqNullSafe(True)
    timestamp = F.when(is_stamped, policy.clock()).otherwise(
        F.col("program_update_date")
    )
    return lookup(df, ids, [table.id_column]).withColumns(
        {"program_update_date": timestamp, "just_stamped": is_stamped}
    )


def restore_stamps(df: DataFrame, table: StagedTable, stamps: DataFrame) -> DataFrame:
    """Reapply retry timestamps from earlier sweeps to a newer snapshot of a staged table that lacks them.

    The join key is the registration (id, origin and organisation), so a new registration of a resent id inherits
    no timestamp. A row gets its registration's last stamp unless its own timestamp made it due outside the date
    range from the first stamp to the last.
    """
    join_keys = [table.id_column, "sistema_origem", "org_id"]
    stamp_ranges = (
        stamps.filter(F.col("entity_type") == table.entity_type)
        .withColumnRenamed("entity_id", table.id_column)
        .groupBy(*join_keys)
        .agg(
            F.min("program_update_date").alias("first_stamp"),
            F.max("program_update_date").alias("last_stamp"),
        )
    )
    was_due = "(to_date(program_update_date) + 1 BETWEEN to_date(first_stamp) AND to_date(last_stamp)) IS NOT FALSE"
    timestamp = F.expr(
        f"coalesce(if({was_due}, last_stamp, NULL), program_update_date)"
    )
    return (
        lookup(df, stamp_ranges, join_keys, nulls_match=True)
        .withColumn("program_update_date", timestamp)
        .select(*df.columns)
    )
