"""A restartable sweep run: validate the send cap, check for backlog, write requests, stamp rows and publish."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial, reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.branches import BRANCHES, Branch, payload_fields
from unstick.functions.policy import RetryPolicy
from unstick.operators.backlog import (
    SEND_ORDER,
    match_backlog,
    build_resend_queue,
    build_empty_backlog_log,
)
from unstick.operators.cap import build_cap_rejects, get_cap_setting
from unstick.operators.drain import split_into_runs
from unstick.operators.joins import lookup
from unstick.operators.ordered import take_first_rows
from unstick.operators.stamps import apply_stamps, sent_ids
from unstick.sources.runs import Outputs, ConcurrentRunError, Run
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    BUREAU_PAYLOAD,
    REJECTS,
    RUN_LOG,
    STAGED_TABLES,
    STAMPED_IDS,
    STAMPED_REGISTRATIONS,
    TRACKING,
    WORKLIST,
    StagedTable,
    Table,
)
from unstick.sources.tables import Tables, create_single_row_df
from unstick.sources.workspace import materialize, run_concurrently

# The outbox written by `BacklogDrain`. Its rows are also visible to readers of `BUREAU_OUTBOX`.
BUREAU_OUTBOX_BY_RUN = Table(
    BUREAU_OUTBOX.name,
    {**BUREAU_OUTBOX.columns, "run_number": "int"},
    ("run_number", "branch"),
)


@dataclass
class Sweep:
    """A run that sweeps the given branches in order and can be restarted at any point.

    Each branch's requests are checkpointed as a separate step. The saved requests then determine which rows are
    stamped with a new `program_update_date`, and all outputs are published atomically. A restart skips completed
    steps and reuses the first attempt's timestamp and cap, so it stamps exactly what that attempt selected.

    `max_sends` overrides the worklist's cap. `waiting` is a precomputed `get_waiting_requests` result to use in
    place of the history; its lookback window must not start later than this run's.
    """

    tables: Tables
    run: Run
    policy: RetryPolicy
    branches: Sequence[Branch] = BRANCHES
    deduplicate_establishments: bool = False
    max_sends: int | None = None
    waiting: DataFrame | None = None

    def __post_init__(self) -> None:
        self._staged = [
            table
            for table in STAGED_TABLES
            if any(branch.staged is table for branch in self.branches)
        ]
        start_state = self.run.remember(
            "start",
            lambda: {"clock": self.policy.now.isoformat(), "after": self._last_sweep()},
        )
        self.policy = self.policy.at(datetime.fromisoformat(start_state["clock"]))
        self._started_after = start_state["after"]
        self._matching = Lock()
        self._matched: DataFrame | None = None

    def save_requests(self) -> Sweep:
        """Select and save each branch's requests. They are not visible to readers until `finish`."""
        if not self._cap["error_code"]:
            run_concurrently(
                self.tables.spark,
                [partial(self._sweep_table, table) for table in self._staged],
            )
        return self

    def finish(self) -> Sweep:
        """Run the remaining steps, and publish requests and stamps atomically."""
        self.save_requests()
        self.run.save("stamps", self._snapshots_and_rejects).save(
            "changes", self._changes
        )
        if (
            not self.run.published
            and (latest_run_id := self._last_sweep()) != self._started_after
        ):
            raise ConcurrentRunError(
                f"run {latest_run_id} was published since {self.run.run_id} began; start a new run instead"
            )
        self.run.publish()
        return self

    def requests(self) -> DataFrame:
        """Return the saved request payloads with their `entity_id`."""
        return self.run.read(BUREAU_OUTBOX).select(*BUREAU_PAYLOAD, "entity_id")

    def snapshot(self, table: StagedTable) -> DataFrame:
        """Return the finished run's snapshot of a staged table, or the input table if it wrote none."""
        return (
            self.run.read(table) if self.run.parts(table) else self.tables.read(table)
        )

    def _last_sweep(self) -> str | None:
        """Return the id of the latest published run that stamped any of this run's tables."""
        sweep_runs = (
            run for run in reversed(self.run.store.runs()) if run.parts(STAMPED_IDS)
        )
        return next(
            (run.run_id for run in sweep_runs if any(map(run.parts, self._staged))),
            None,
        )

    @cached_property
    def _cap(self) -> dict:
        return self.run.remember("cap", self._check_inputs_and_cap)

    def _check_inputs_and_cap(self) -> dict:
        if self.max_sends is not None:
            self.tables.check(TRACKING, *self._staged)
            return {
                "max_sends": max(self.max_sends, 0),
                "error_code": None,
                "cap_rows": 1,
            }
        self.tables.check(WORKLIST, TRACKING, *self._staged)
        cap = get_cap_setting(self.tables.read(WORKLIST)).first()
        return {
            "max_sends": int(cap.max_sends),
            "error_code": cap.error_code,
            "cap_rows": cap.cap_rows,
        }

    def _matches(self) -> DataFrame:
        """Materialize the backlog matches once for all branches: the only scan of the large tables before stamping."""
        with self._matching:
            if self._matched is None:
                match_args = (
                    self.branches,
                    self.deduplicate_establishments,
                    self.waiting,
                )
                self._matched = materialize(
                    match_backlog(self.tables, self.policy, *match_args)
                )
        return self._matched

    def _sweep_table(self, table: StagedTable) -> None:
        """Sweep one table's branches sequentially. They are independent of the other table's branches."""
        branches = [branch for branch in self.branches if branch.staged is table]
        for branch in branches:
            self.run.save(
                branch.name,
                partial(self._sweep, branch, is_first=branch is branches[0]),
            )

    def _sweep(self, branch: Branch, is_first: bool) -> Outputs:
        matches_df = self._matches().filter(F.col("branch") == branch.name)
        if not is_first:
            # No deduplication rule reads the stamp, so excluding an earlier sweep's ids equals applying its stamps.
            sent_ids_df = sent_ids(self.run.read(BUREAU_OUTBOX), branch.staged)
            matches_df = lookup(matches_df, sent_ids_df, ["entity_id"], "anti")
        backlog_count, sendable_count = matches_df.selectExpr(
            "coalesce(sum(gate_pairs), 0)", "count_if(sendable)"
        ).first()
        backlog_count_df = create_single_row_df(
            self.tables.spark, branch=branch.name, backlog_count=backlog_count
        )
        max_sends = min(self._cap["max_sends"], sendable_count) if backlog_count else 0
        return {
            **self._send(build_resend_queue(matches_df), max_sends),
            RUN_LOG: build_empty_backlog_log(backlog_count_df),
        }

    def _send(self, queue_df: DataFrame, max_sends: int) -> Outputs:
        return {
            BUREAU_OUTBOX: take_first_rows(queue_df, SEND_ORDER, max_sends).withColumns(
                payload_fields()
            )
        }

    def _snapshots_and_rejects(self) -> Outputs:
        """Build stamped snapshots, or rejects if the cap is invalid. Tables with no requests get no new snapshot."""
        if self._cap["error_code"]:
            cap_df = create_single_row_df(
                self.tables.spark,
                cap_rows=self._cap["cap_rows"],
                error_code=self._cap["error_code"],
            )
            return {REJECTS: build_cap_rejects(cap_df, self.branches)}
        requests_df = self.run.read(BUREAU_OUTBOX)
        partition_dirs = {path.split("/")[-2] for path in requests_df.inputFiles()}
        changed_tables = dict.fromkeys(
            branch.staged
            for branch in self.branches
            if f"branch={branch.name}" in partition_dirs
        )
        return {
            _with_marker_column(table): apply_stamps(
                self.tables.read(table), table, requests_df, self.policy
            )
            for table in changed_tables
        }

    def _changes(self) -> Outputs:
        """Build change sets from the saved snapshots' `just_stamped` rows: by id (for a MERGE) and by registration."""
        stamped_dfs = [
            self.run.read(_with_marker_column(table))
            .filter("just_stamped")
            .withColumns(
                {
                    "entity_type": F.lit(table.entity_type),
                    "entity_id": F.col(table.id_column),
                }
            )
            .select(*STAMPED_REGISTRATIONS.columns)
            for table in self._staged
            if self.run.parts(table)
        ]
        if not stamped_dfs:
            return {}
        changes_df = reduce(DataFrame.union, stamped_dfs)
        ids_df = changes_df.groupBy(
            "entity_type", "entity_id", "program_update_date"
        ).agg(F.count("*").alias("stamped_rows"))
        return {STAMPED_IDS: ids_df, STAMPED_REGISTRATIONS: changes_df.distinct()}


def _with_marker_column(table: StagedTable) -> Table:
    """Extend a table's schema with a `just_stamped` flag, which readers using the base schema do not see."""
    return Table(table.name, {**table.columns, "just_stamped": "boolean"})


class BacklogDrain(Sweep):
    """A sweep repeated at a fixed timestamp, each time with the full cap, until the resend queue is empty.

    Intended for the customer branches, whose backlog check always passes while any request is due.
    """

    def _send(self, queue_df: DataFrame, max_sends: int) -> Outputs:
        return {
            BUREAU_OUTBOX_BY_RUN: split_into_runs(queue_df, max_sends).withColumns(
                payload_fields()
            )
        }
