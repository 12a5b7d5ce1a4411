"""The run timestamp and the retry eligibility rules based on it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.predicates import is_unanswered
from unstick.functions.times import timestamp_literal


@dataclass(frozen=True)
class RetryPolicy:
    """Retry rules evaluated against a fixed run timestamp, so a run that crosses midnight stays consistent.

    `now` is timezone-naive, like the timestamps in the tables.
    """

    now: datetime
    lookback_days: int = codes.LOOKBACK_DAYS
    excluded_source: str = codes.EXCLUDED_SOURCE

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError(
                "the run clock must not have a time zone, as the tables' timestamps have none"
            )
        if self.lookback_days < 0:
            raise ValueError("the look-back must not be negative")

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def lookback_start(self) -> date:
        return self.days_ago(self.lookback_days)

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def at(self, now: datetime) -> RetryPolicy:
        """Return a copy of this policy with a different run timestamp."""
        return replace(self, now=now)

    def clock(self) -> Column:
        return timestamp_literal(self.now)

    def age_in_days(self, column: str) -> Column:
        """Return the calendar days from the column's date to today; negative for future dates."""
        return F.expr(f"datediff(DATE '{self.today}', to_date({column}))")

    def in_lookback(self, column: str) -> Column:
        """True if the timestamp is at or after midnight on `lookback_start`, including future dates."""
        return F.expr(f"{column} >= TIMESTAMP_NTZ '{self.lookback_start}'")

    def retry_due(self) -> Column:
        """True if the registration has never been resent or was last resent yesterday."""
        return F.expr(
            f"program_update_date IS NULL OR to_date(program_update_date) = DATE '{self.days_ago(1)}'"
        )

    def retry_missed(self) -> Column:
        """True if the registration was last resent before yesterday, so it will never be due again."""
        return F.expr(f"program_update_date < TIMESTAMP_NTZ '{self.days_ago(1)}'")

    def covers(self, source_column: str) -> Column:
        """True if the origin or sender is non-empty and not excluded. Never null; also safe on raw stored text."""
        source = F.col(source_column)
        return source.isNotNull() & (source != "") & (source != self.excluded_source)

    def resendable(self) -> Column:
        """True if the request has a known type, an eligible sender and no response, regardless of age."""
        is_known_type = F.col("third_party_type").isin(*codes.TAX_ID_TYPE_CODES)
        return is_known_type & self.covers("subsystem_source") & is_unanswered()
