"""Date and `timestamp_ntz` helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A plain date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day(value: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed from one timestamp column to a later one."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which returns a timezone-aware timestamp."""
    return F.expr(
        f"timestampadd(HOUR, hour({column}), CAST(to_date({column}) AS TIMESTAMP_NTZ))"
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from `start` to `end` inclusive, or no rows if `end` precedes `start`."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
