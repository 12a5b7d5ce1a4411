"""Atomic publishing of multiple output tables.

Output directory layout:

    data/<table>/run_id=<id>/attempt=<random>/   Parquet files; every write goes to a new directory
    progress/<id>/<step>.json                    checkpoint of a completed step, used to resume after a restart
    published/<id>.json                          manifest listing the directories of a completed run
    index/<number>.json                          consolidated manifests, so readers need not open each one

Readers only follow manifests in `published/`, so writing the manifest last commits the run. This also works on
object stores, where directory renames are not atomic. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession

from unstick.sources.files import HadoopFolder
from unstick.sources.schemas import Table
from unstick.sources.workspace import new_output_dir, run_concurrently

# The DataFrame for each table. Pass a callable when planning is expensive, so it does not block the other writes.
Outputs = Mapping[Table, DataFrame | Callable[[], DataFrame]]

_RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")

# Number of runs between manifest index writes. Streaming publishes one run per micro-batch, so manifests accumulate.
INDEX_EVERY = 256


class ConcurrentRunError(RuntimeError):
    """Raised when another run was published after this one started, risking duplicate sends."""


class RunOptions(TypedDict, total=False):
    """A job's output directory and run id. Rerunning with a published id is idempotent."""

    out_dir: str | None
    run_id: str | None


class TablePart(TypedDict):
    """A data directory written for a table; `path` is relative to the output directory."""

    table: str
    path: str
    split_by: list[str]


class RunStore:
    """An output directory and its published runs. Defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike | None = None):
        self.spark = spark
        self.folder = HadoopFolder(
            spark, new_output_dir(spark) if folder is None else os.fspath(folder)
        )
        self._published: dict[str, Run] = {}
        self._indexes: dict[str, dict] = {}

    def run(self, run_id: str | None = None) -> Run:
        """Return the new, in-progress or published run for `run_id`, generating an id if none is given."""
        run_id = uuid.uuid4().hex if run_id is None else run_id
        if not _RUN_ID.fullmatch(run_id):
            raise ValueError(
                f"run id {run_id!r} must be letters and digits, with '.', '_' or '-' between"
            )
        return self._published.get(run_id) or Run(self, run_id)

    def publish(self, run_id: str | None, outputs: Outputs) -> Run:
        """Write and publish `outputs` as a single-step run."""
        return self.run(run_id).write(outputs).publish()

    def run_ids(self) -> list[str]:
        """Return the ids of the published runs."""
        return [
            name.removesuffix(".json") for name in self.folder.children("published")
        ]

    def runs(self) -> list[Run]:
        """Return the published runs, oldest first."""
        for name in set(self.folder.children("index")) - set(self._indexes):
            self._indexes[name] = index = self.folder.read(f"index/{name}")
            self._published |= {
                run_id: Run(self, run_id, manifest)
                for run_id, manifest in index.items()
            }
        for run_id in self.run_ids():
            self._published[run_id] = self.run(run_id)
        return sorted(
            self._published.values(), key=lambda run: (run.sequence, run.run_id)
        )

    def write_index(self) -> None:
        """Write all unindexed manifests to a new index file."""
        runs = self.runs()
        indexed_ids = set().union(*self._indexes.values())
        manifests = {
            run.run_id: run.manifest for run in runs if run.run_id not in indexed_ids
        }
        self.folder.write_once(f"index/{len(runs)}.json", manifests)

    def holds(self, table: Table) -> bool:
        """Return whether any published run wrote to `table`."""
        return any(run.parts(table) for run in self.runs())

    def read(
        self, table: Table, runs: Iterable[Run] | None = None, with_run_id: bool = False
    ) -> DataFrame:
        """Read the rows written to `table` by `runs`, defaulting to all published runs."""
        parts = [
            part
            for run in (self.runs() if runs is None else runs)
            for part in run.parts(table)
        ]
        return self.read_parts(table, parts, with_run_id)

    def latest(self, table: Table) -> DataFrame | None:
        """Return the latest published snapshot of `table`, or None if there is none."""
        return next(
            (run.read(table) for run in reversed(self.runs()) if run.parts(table)), None
        )

    def read_parts(
        self, table: Table, parts: Iterable[TablePart], with_run_id: bool = False
    ) -> DataFrame:
        """Read the given parts of `table`, using one scan per partitioning scheme."""
        if with_run_id:
            table = Table(table.name, {**table.columns, "run_id": "string"})
        paths_by_partitioning = defaultdict(list)
        for part in parts:
            paths_by_partitioning[tuple(part["split_by"])].append(
                f"{self.folder.path}/{part['path']}"
            )
        scans = [
            self.spark.read.schema(table.ddl)
            .option("basePath", f"{self.folder.path}/data/{table.name}")
            .parquet(*paths)
            .selectExpr(*table.columns)
            for paths in paths_by_partitioning.values()
        ]
        return reduce(DataFrame.union, scans) if scans else table.empty(self.spark)


class Run:
    """A job run whose steps are each checkpointed once and then published atomically."""

    def __init__(self, store: RunStore, run_id: str, manifest: dict | None = None):
        self.store = store
        self.run_id = run_id
        self._steps: dict[str, list[TablePart]] = {}
        self.manifest = manifest or store.folder.read(f"published/{run_id}.json")

    @property
    def published(self) -> bool:
        return self.manifest is not None

    @property
    def started(self) -> bool:
        """Whether this or an earlier attempt has checkpointed any progress."""
        return self.store.folder.exists(f"progress/{self.run_id}")

    @property
    def sequence(self) -> int:
        """The sequence number of a published run, in publish order."""
        return self.manifest["sequence"]

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute and checkpoint a JSON value on the first attempt, and return the same value on restarts."""
        value = self.recall(name)
        if value is None:
            value = self.store.folder.write_once(
                f"progress/{self.run_id}/{name}.json", compute()
            )
        return value

    def recall(self, name: str) -> Any | None:
        """Return the value that `remember` checkpointed under `name`, or None."""
        return self.store.folder.read(f"progress/{self.run_id}/{name}.json")

    def save(self, step: str, build_outputs: Callable[[], Outputs]) -> Run:
        """Build and write a step's output tables, unless an earlier attempt completed the step."""
        if not self.published:
            self._steps[step] = self.remember(
                step, lambda: self._write_all(build_outputs())
            )
        elif step not in self.manifest["steps"]:
            raise ValueError(
                f"run id {self.run_id} was already used for other work in {self.store.folder.path}"
            )
        return self

    def write(self, outputs: Outputs) -> Run:
        """Save `outputs` as a step named after its tables. Use for outputs that are cheap to construct."""
        return self.save("-".join(table.name for table in outputs), lambda: outputs)

    def publish(self) -> Run:
        """Atomically make the saved steps visible to readers."""
        if not self.published:
            manifest = {
                "sequence": self.store.folder.count("published"),
                "steps": self._steps,
            }
            self.manifest = self.store.folder.write_once(
                f"published/{self.run_id}.json", manifest
            )
            if (self.sequence + 1) % INDEX_EVERY == 0:
                self.store.write_index()
        return self

    def parts(self, table: Table) -> list[TablePart]:
        steps = self.manifest["steps"] if self.published else self._steps.copy()
        return [
            part
            for parts in steps.values()
            for part in parts
            if part["table"] == table.name
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the rows this run has written to `table` so far."""
        return self.store.read(table, [self])

    def _write_all(self, outputs: Outputs) -> list[TablePart]:
        return run_concurrently(
            self.store.spark,
            [partial(self._write_table, *output) for output in outputs.items()],
        )

    def _write_table(
        self, table: Table, df: DataFrame | Callable[[], DataFrame]
    ) -> TablePart:
        df = df() if callable(df) else df
        path = f"data/{table.name}/run_id={self.run_id}/attempt=a{uuid.uuid4().hex}"
        table.conform(df).write.partitionBy(*table.split_by).parquet(
            f"{self.store.folder.path}/{path}"
        )
        return TablePart(table=table.name, path=path, split_by=list(table.split_by))
