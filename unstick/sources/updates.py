"""Merge the updates published by earlier jobs into the current inputs on read.

Jobs never modify their inputs, so this is how a sweep sees the retry timestamps and resends of earlier runs. The
inputs are always read in their current state; the store contributes only the changes made by the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.operators.feed import apply_feed
from unstick.operators.stamps import restore_stamps
from unstick.sources.history import MERGED_ANSWERS, RESENDS, HistoryStore
from unstick.sources.runs import RunStore
from unstick.sources.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ESTABLISHMENTS,
    RECOVERY_ROWS,
    STAMPED_REGISTRATIONS,
    TRACKING,
    UPLOADED_WORKLIST,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Tables

# Maps each input table to the published tables that update it.
_UPDATE_TABLES_BY_INPUT = {
    WORKLIST: (UPLOADED_WORKLIST, RECOVERY_ROWS),
    TRACKING: (RESENDS, MERGED_ANSWERS),
    CUSTOMERS: (STAMPED_REGISTRATIONS, CUSTOMER_CHANGES),
    ESTABLISHMENTS: (STAMPED_REGISTRATIONS,),
}


def with_published_updates(tables: Tables, store: RunStore) -> Tables:
    """Apply the store's retry timestamps, customer changes, resends, answers, uploads and recovery cases."""
    return _UpdatedTables(without_published_updates(tables, store), store)


def without_published_updates(tables: Tables, store: RunStore) -> Tables:
    """Undo `with_published_updates` for the same store, so its own output is not fed back to it as input."""
    is_updated = (
        isinstance(tables, _UpdatedTables)
        and tables.store.folder.path == store.folder.path
    )
    return tables.beneath() if is_updated else tables


class _UpdatedTables(Tables):
    def __init__(self, inputs: Tables, store: RunStore):
        super().__init__(inputs.spark)
        self.store = store
        self._inputs = inputs
        self._built: dict[Table, tuple[object, DataFrame]] = {}

    def beneath(self) -> Tables:
        return self._inputs.replacing(**self._frames)

    def raw(self, table: Table) -> DataFrame:
        if not self._updating_runs(table):
            return self.beneath().raw(table)
        version = self.version(table)
        if table not in self._built or self._built[table][0] != version:
            self._built[table] = version, self._updated(table)
        return self._built[table][1]

    def path(self, table: Table) -> str | None:
        return None if self._updating_runs(table) else self.beneath().path(table)

    def version(self, table: Table) -> object:
        return self.beneath().version(table), self._updating_runs(table)

    def _updating_runs(self, table: Table) -> int:
        update_tables = (
            () if table.name in self._frames else _UPDATE_TABLES_BY_INPUT.get(table, ())
        )
        return sum(any(map(run.parts, update_tables)) for run in self.store.runs())

    def _updated(self, table: Table) -> DataFrame:
        if table is WORKLIST:
            worklist_df = self._inputs.raw(WORKLIST).select(*WORKLIST.columns)
            published_df = self.store.read(UPLOADED_WORKLIST).union(
                self.store.read(RECOVERY_ROWS)
            )
            return worklist_df.union(
                published_df.select(
                    *(F.col(name).cast(dtype) for name, dtype in worklist_df.dtypes)
                )
            )
        if table is TRACKING:
            return HistoryStore(self.store).laid_over(self._inputs.read(TRACKING))
        timestamps_df = self.store.read(STAMPED_REGISTRATIONS)
        df = restore_stamps(self._inputs.read(table), table, timestamps_df)
        if table is CUSTOMERS and self.store.holds(CUSTOMER_CHANGES):
            # Updated registrations inherit their retry timestamp; those inserted by the feed need a second pass.
            df = restore_stamps(
                apply_feed(df, self.store.read(CUSTOMER_CHANGES)), table, timestamps_df
            )
        return df
