"""Request history partitioned by day, so a sweep reads only its lookback window."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unstick.functions.digests import checksum_sql
from unstick.operators.answers import merge_answers, find_unmatched_answers
from unstick.operators.joins import lookup
from unstick.sources.runs import TablePart, Run, RunStore
from unstick.sources.schemas import ANSWERS, QUARANTINED_ANSWERS, TRACKING, Table
from unstick.sources.workspace import materialize

HISTORY = Table(
    "request_history", {**TRACKING.columns, "request_day": "date"}, ("request_day",)
)
RESENDS = Table("resent_requests", TRACKING.columns)
MERGED_ANSWERS = Table("merged_answers", ANSWERS.columns)

# Days are identified by partition value: an ISO date, or Spark's default partition name for null dates.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_PARTITION_EXPR = f"coalesce(string(to_date(request_date)), '{_NULL_PARTITION}')"

# Maps a day to the checksum of its input rows, or None if it has no rows.
DayChecksums = dict[str, str | None]


class HistoryStore:
    """A day-partitioned copy of the input requests and published resends, with published answers merged in.

    Resends and answers are also stored separately, so a partition can be rebuilt from new input without losing
    them. Loads are incremental and rebuild only stale partitions. Superseded files are retained, so sweeps reading
    them concurrently are unaffected. Loading with an already published run id is a no-op.
    """

    def __init__(self, store: RunStore):
        self._store = store

    def laid_over(self, tracking: DataFrame) -> DataFrame:
        """Return the history that `load(tracking)` would produce, without updating the store."""
        return merge_answers(
            self._with_resends(tracking), self._store.read(MERGED_ANSWERS)
        )

    def load(self, tracking: DataFrame) -> None:
        """Rebuild the day partitions where `tracking` differs from the previously loaded input."""
        if changed_days := self._changed(_compute_day_checksums(tracking)):
            self._rebuild(self._store.run(), tracking, lambda: changed_days)

    def replace_days(
        self, run_id: str | None, tracking: DataFrame, days: Sequence[date]
    ) -> None:
        """Rebuild only the given day partitions from `tracking`."""
        partitions = dict.fromkeys(day.isoformat() for day in days)
        self._rebuild(
            self._store.run(run_id),
            tracking,
            lambda: partitions
            | _compute_day_checksums(tracking.filter(_build_day_filter(partitions))),
        )

    def merge(
        self, run_id: str | None, tracking: DataFrame, answers: DataFrame
    ) -> None:
        """Load `tracking` and merge new answers, rebuilding the partitions that contain their requests.

        Unmatched answers are quarantined but also retained, so they are merged if their request arrives later.
        """
        run = self._store.run(run_id)
        known_ids = self._store.read(MERGED_ANSWERS).select("answer_id")
        new_answers = run.write(
            {
                MERGED_ANSWERS: lookup(
                    answers, known_ids, ["answer_id"], "anti"
                ).distinct()
            }
        ).read(MERGED_ANSWERS)
        if run.published:
            return
        matched_requests = lookup(
            self._with_resends(tracking),
            new_answers.select("request_id").distinct(),
            ["request_id"],
            "semi",
        )
        request_days = materialize(
            matched_requests.selectExpr("request_id", f"{_DAY_PARTITION_EXPR} AS day")
        )

        def find_stale_days() -> DayChecksums:
            checksums = _compute_day_checksums(tracking)
            affected_days = request_days.select("day").distinct().collect()
            return self._changed(checksums) | {
                day: checksums.get(day) for (day,) in affected_days
            }

        self._rebuild(
            run.write(
                {QUARANTINED_ANSWERS: find_unmatched_answers(request_days, new_answers)}
            ),
            tracking,
            find_stale_days,
        )

    def add_resends(self, run_id: str, resends: DataFrame) -> None:
        """Append resent requests, which are not part of the input, without rewriting existing rows."""
        run = self._store.run(run_id)
        run.save(
            RESENDS.name,
            lambda: {RESENDS: resends, HISTORY: self._stored_form(resends, run)},
        ).publish()

    def read(self, since: date | None = None) -> DataFrame:
        """Read the history, including `request_day`, optionally pruned to partitions on or after `since`."""
        parts_by_day: dict[str, list[TablePart]] = defaultdict(list)
        for run in self._store.runs():
            for part in run.parts(HISTORY):
                for day in run.recall("days") or ():
                    parts_by_day.pop(day, None)
                for day_dir in self._store.folder.children(part["path"]):
                    parts_by_day[day_dir.partition("=")[2]].append(
                        {**part, "path": f"{part['path']}/{day_dir}"}
                    )
        selected_days = [
            day
            for day in parts_by_day
            if since is None or (day != _NULL_PARTITION and day >= since.isoformat())
        ]
        return self._store.read_parts(
            HISTORY, [part for day in selected_days for part in parts_by_day[day]]
        )

    def _with_resends(self, tracking: DataFrame) -> DataFrame:
        return tracking.unionByName(self._store.read(RESENDS))

    def _stored_form(self, requests: DataFrame, run: Run) -> DataFrame:
        """Merge matching answers from `run` and earlier runs into `requests`, and add the partition column."""
        answers = run.read(MERGED_ANSWERS)
        if self._store.holds(MERGED_ANSWERS):
            request_ids = materialize(requests.select("request_id").distinct())
            answers = answers.union(
                lookup(
                    self._store.read(MERGED_ANSWERS),
                    request_ids,
                    ["request_id"],
                    "semi",
                )
            )
        merged = merge_answers(requests, answers).withColumn(
            "request_day", F.to_date("request_date")
        )
        # Rebalancing compacts a day's late rows into a few files while still splitting a skewed day across tasks.
        return merged.hint("rebalance", "request_day")

    def _changed(self, checksums: DayChecksums) -> DayChecksums:
        stored: DayChecksums = {}
        for run in self._store.runs():
            if run.parts(HISTORY):
                stored |= run.recall("days") or {}
        return {
            day: checksums.get(day)
            for day in stored | checksums
            if checksums.get(day) != stored.get(day)
        }

    def _rebuild(
        self, run: Run, tracking: DataFrame, select_days: Callable[[], DayChecksums]
    ) -> None:
        def build_outputs() -> dict[Table, DataFrame]:
            requests = self._with_resends(tracking).filter(
                _build_day_filter(run.remember("days", select_days))
            )
            return {HISTORY: self._stored_form(requests, run)}

        run.save(HISTORY.name, build_outputs).publish()


def _compute_day_checksums(tracking: DataFrame) -> DayChecksums:
    """Compute order-independent checksums in one scan, shuffling and collecting only per-day aggregates."""
    checksum = F.expr(f"concat(count(*), '/', {checksum_sql(TRACKING.columns)})")
    return dict(tracking.groupBy(F.expr(_DAY_PARTITION_EXPR)).agg(checksum).collect())


def _build_day_filter(days: Collection[str]) -> Column:
    date_literals = [f"DATE '{day}'" for day in days if day != _NULL_PARTITION]
    conditions = ["request_date IS NULL"] if _NULL_PARTITION in days else []
    if date_literals:
        # The range predicate enables file skipping; the IN list then selects the exact days.
        dates_sql = ", ".join(date_literals)
        range_sql = (
            f"BETWEEN array_min(array({dates_sql})) AND array_max(array({dates_sql}))"
        )
        conditions.append(
            f"to_date(request_date) {range_sql} AND to_date(request_date) IN ({dates_sql})"
        )
    return F.expr(" OR ".join(conditions) or "false")
