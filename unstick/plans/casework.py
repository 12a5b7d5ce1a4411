"""Jobs that run by-case commands, either after an upload or together with the daily sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import BRANCHES, branch_attribute
from unstick.functions.policy import RetryPolicy
from unstick.functions.routing import command_job, is_by_key
from unstick.operators.backlog import sum_by_branch
from unstick.operators.joins import lookup
from unstick.operators.replay import job_name
from unstick.plans.dispatch import all_outboxes, dispatch, dispatch_new_commands
from unstick.plans.intake import load_worklist_uploads
from unstick.plans.sweeps import run_sweeps
from unstick.sources.runs import RunStore
from unstick.sources.schemas import (
    COMMANDS,
    REJECTS,
    STAGED_TABLES,
    PROCESSED_COMMANDS,
    TRACKING,
    UPLOADED_WORKLIST,
    WORKLIST,
)
from unstick.sources.tables import Source, open_tables
from unstick.sources.updates import with_published_updates


def replay_uploaded_cases(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the uploaded key lists and run their cases' commands against the worklist plus the uploaded keys.

    A case's existing rows are replayed too. Each load triggers one replay, so a later call with the same `out_dir`
    processes only newly uploaded cases. Returns the rows written to the three outboxes.
    """
    inputs = open_tables(spark, source, check=[COMMANDS, WORKLIST, *STAGED_TABLES])
    store = RunStore(spark, out_dir)
    run = store.run(run_id)
    load_worklist_uploads(
        spark, inputs, out_dir=store.folder.path, run_id=f"{run.run_id}-uploads"
    )

    def get_pending_load_ids() -> list[str]:
        runs = store.runs()
        replayed_ids = {
            load_id
            for other in runs
            if other.parts(PROCESSED_COMMANDS)
            for load_id in other.recall("loads") or ()
        }
        return [
            other.run_id
            for other in runs
            if other.parts(UPLOADED_WORKLIST) and other.run_id not in replayed_ids
        ]

    uploaded = store.read(
        UPLOADED_WORKLIST, map(store.run, run.remember("loads", get_pending_load_ids))
    )
    cases = uploaded.selectExpr("comentario AS chamado").distinct()
    commands = lookup(inputs.read(COMMANDS), cases, ["chamado"], "semi")
    return all_outboxes(dispatch(with_published_updates(inputs, store), commands, run))


def run_cases_and_sweeps(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all commands and sweeps that read the worklist, and return `sent_rows` and `error_code` for each.

    This covers every by-case command not yet processed in `out_dir`, and the daily sweeps, published as
    `sweep-<date>`. If the worklist stores ids as strings, an invalid id fails only the calls that use it.
    """
    store = RunStore(spark, out_dir)
    tables = with_published_updates(
        open_tables(
            spark, source, check=[COMMANDS, WORKLIST, TRACKING, *STAGED_TABLES]
        ),
        store,
    )
    case_commands = tables.read(COMMANDS).filter(
        ~is_by_key() & command_job().isNotNull()
    )
    replay_run = dispatch_new_commands(tables, case_commands, store.run(run_id))
    sweep = run_sweeps(
        spark,
        tables,
        policy=policy,
        out_dir=store.folder.path,
        run_id=f"sweep-{policy.today}",
    )

    command_summary = (
        case_commands.join(replay_run.read(PROCESSED_COMMANDS), "command_id", "semi")
        .join(
            all_outboxes(replay_run).groupBy("command_id").count(), "command_id", "left"
        )
        .join(replay_run.read(REJECTS), "command_id", "left")
        .select(
            "command_id",
            job_name(),
            F.zeroifnull("count").alias("sent_rows"),
            "error_code",
        )
    )
    sweep_summary = (
        sum_by_branch(sweep.requests().selectExpr("branch", "1 AS sent_rows"), BRANCHES)
        .withColumn("job", branch_attribute(lambda branch: branch.sweep_job))
        .join(sweep.run.read(REJECTS), "job", "left")
    )
    return command_summary.union(sweep_summary.select(*command_summary.columns))
