"""Apply the customer change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.predicates import is_valid_change
from unstick.operators.joins import lookup
from unstick.sources.schemas import CUSTOMERS, FEED, REGISTRATION_KEY
from unstick.sources.workspace import materialize

# Sort order of a registration's changes; the latest takes precedence.
CHANGE_ORDER = ("last_update_date", "change_id")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each registration's latest valid change, regardless of arrival order. Also supports streaming input."""
    value_columns = [
        column
        for column in FEED.columns
        if column not in (*REGISTRATION_KEY, *CHANGE_ORDER)
    ]
    return (
        feed.filter(is_valid_change())
        .groupBy(*REGISTRATION_KEY)
        .agg(F.max(F.struct(*CHANGE_ORDER, *value_columns)).alias("change"))
        .select(*REGISTRATION_KEY, "change.*")
    )


def apply_feed(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the customer table with the feed's upserts and deletes applied.

    A registration's latest change applies unless a staged row is newer. It removes all the registration's
    rows, and an upsert inserts one row with their latest `program_update_date`, so that a change of address does
    not make a sweep resend it again on the same day.
    """
    changes = materialize(get_latest_changes(feed))
    matched = lookup(
        customers,
        changes.select(*REGISTRATION_KEY),
        REGISTRATION_KEY,
        "semi",
        nulls_match=True,
    )
    staged_dates = matched.groupBy(*REGISTRATION_KEY).agg(
        F.max("last_update_date").alias("staged_date"),
        F.max("program_update_date").alias("program_update_date"),
    )
    applied = materialize(
        lookup(changes, staged_dates, REGISTRATION_KEY, nulls_match=True).filter(
            "staged_date IS NULL OR staged_date <= last_update_date"
        )
    )
    unchanged = lookup(
        customers,
        applied.select(*REGISTRATION_KEY),
        REGISTRATION_KEY,
        "anti",
        nulls_match=True,
    )
    return unchanged.unionByName(
        applied.filter(F.col("change_type") == codes.UPSERT).select(*CUSTOMERS.columns)
    )
