"""Support entry point: dispatch a single command or a table of commands to the three outboxes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import codes
from unstick.functions.branches import BRANCHES, payload_fields
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import matches_key, matches_case
from unstick.functions.routing import selects_job
from unstick.operators import replay
from unstick.operators.backlog import (
    compute_backlog_gates,
    match_backlog,
    build_empty_backlog_log,
)
from unstick.operators.cap import build_cap_rejects, get_cap_setting
from unstick.operators.joins import lookup
from unstick.sources.runs import ConcurrentRunError, Run, RunStore
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    COMMANDS,
    CONTRACT_OUTBOX,
    MESSAGE_OUTBOX,
    OUTBOXES,
    REJECTS,
    RUN_LOG,
    STAGED_TABLES,
    PROCESSED_COMMANDS,
    TRACKING,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, Tables, create_single_row_df, open_tables

# Common schema for the union of the three outboxes.
_ALL_OUTBOXES = Table(
    "all_outboxes",
    {
        "command_id": "bigint",
        "outbox": "string",
        "route": "string",
        "origin": "string",
        "entity_id": "bigint",
        "third_party_number": "string",
        "org_id": "bigint",
        "request_id": "bigint",
    },
)


@dataclass(frozen=True)
class SupportCommand:
    """A single support command. `job` is "messages", "contracts" or "bureau"; `case` takes precedence over a key."""

    job: str
    entity_id: int | None = None
    origin: str | None = None
    entity_type: str | None = None
    case: str | None = None
    command_id: int | None = None

    def as_commands(self, spark: SparkSession) -> DataFrame:
        """Return this command as a single-row DataFrame with the `COMMANDS` schema."""
        command = create_single_row_df(
            spark,
            command_id=self.command_id,
            opcao=codes.JOB_OPTIONS[self.job],
            correlation=self.entity_id,
            origem=self.origin or None,
            tipo=self.entity_type or None,
            chamado=self.case or None,
        )
        return COMMANDS.conform(command)


def build_command_outputs(
    tables: Tables, commands: DataFrame | SupportCommand, all_routes: bool = False
) -> dict[Table, Callable[[], DataFrame]]:
    """Map each outbox and the rejects table to a function that builds its rows from the commands.

    A command with no route, or whose case contains an invalid id, is rejected without affecting the others. A
    command with an unknown option is a no-op.
    """
    call = commands if isinstance(commands, SupportCommand) else None
    # A single command's arguments are literals, so predicate pushdown lets the scans skip most files.
    worklist = tables.listings(matches_case(call.case) if call else None)
    commands = COMMANDS.empty_as_null(
        call.as_commands(tables.spark) if call else commands
    )
    commands, invalid_id_rejects = replay.split_invalid_id_commands(commands, worklist)

    def get_job_keys(job: str) -> DataFrame:
        return replay.get_command_keys(commands.filter(selects_job(job)), worklist)

    def build_bureau_requests() -> DataFrame:
        pending = tables.pending()
        if call and not call.case:
            pending = pending.filter(matches_key(call.entity_id, call.origin))
        requests = replay.build_command_requests(
            commands.filter(selects_job("bureau")), pending, worklist
        )
        return requests.withColumns(payload_fields())

    return {
        MESSAGE_OUTBOX: lambda: replay.route_messages(get_job_keys("messages")),
        CONTRACT_OUTBOX: lambda: replay.route_contracts(
            get_job_keys("contracts"), all_routes
        ),
        BUREAU_OUTBOX: build_bureau_requests,
        REJECTS: lambda: replay.build_route_rejects(
            commands, worklist, all_routes
        ).union(invalid_id_rejects),
    }


def dispatch(
    tables: Tables,
    commands: DataFrame | SupportCommand,
    run: Run,
    all_routes: bool = False,
) -> Run:
    """Run the commands, and publish their ids, outbox rows, rejects and log lines together as `run`."""
    return publish_with_log(_save_command_outputs(tables, commands, run, all_routes))


def dispatch_new_commands(
    tables: Tables, commands: DataFrame, run: Run, all_routes: bool = False
) -> Run:
    """Dispatch only the commands that no published run has processed."""
    is_restart = run.started and not run.published
    _save_command_outputs(
        tables, get_pending_commands(commands, run.store), run, all_routes
    )
    if (
        is_restart
        and get_pending_commands(
            processed := run.read(PROCESSED_COMMANDS), run.store
        ).count()
        < processed.count()
    ):
        raise ConcurrentRunError(
            f"another run took commands of {run.run_id} since it stopped; start a new run instead"
        )
    return publish_with_log(run)


def _save_command_outputs(
    tables: Tables, commands: DataFrame | SupportCommand, run: Run, all_routes: bool
) -> Run:
    processed = (
        commands.as_commands(tables.spark)
        if isinstance(commands, SupportCommand)
        else commands
    )
    return run.save(
        "commands",
        lambda: {
            **build_command_outputs(tables, commands, all_routes),
            PROCESSED_COMMANDS: processed,
        },
    )


def publish_with_log(run: Run) -> Run:
    """Publish a run with one log line per request in its saved bureau outbox."""
    return run.write(
        {RUN_LOG: replay.build_request_log(run.read(BUREAU_OUTBOX))}
    ).publish()


def get_pending_commands(
    commands: DataFrame, store: RunStore, runs: Sequence[Run] | None = None
) -> DataFrame:
    """Return the commands not yet processed by any of `runs`, which defaults to all published runs.

    Jobs for a single command type do not record processed ids, so these are inferred from their outbox rows.
    """
    runs = store.runs() if runs is None else runs
    if not runs:
        return commands
    untracked_runs = [run for run in runs if not run.parts(PROCESSED_COMMANDS)]
    sent_ids = (
        store.read(outbox, untracked_runs).select("command_id").distinct()
        for outbox in OUTBOXES
    )
    return lookup(
        commands,
        reduce(DataFrame.union, sent_ids, store.read(PROCESSED_COMMANDS, runs)),
        ["command_id"],
        "anti",
    )


def all_outboxes(run_or_store: Run | RunStore) -> DataFrame:
    """Union the three outboxes into one DataFrame, using `branch` as the route for bureau requests."""
    return reduce(
        DataFrame.union,
        (
            _ALL_OUTBOXES.conform(
                run_or_store.read(outbox)
                .withColumnsRenamed({"branch": "route", "contract_id": "entity_id"})
                .withColumn("outbox", F.lit(outbox.name))
            )
            for outbox in OUTBOXES
        ),
    )


def dispatch_commands(
    spark: SparkSession,
    source: Source,
    *,
    call: SupportCommand | None = None,
    all_routes: bool = False,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run every support command, or only `call`, and return the rows written to the three outboxes.

    Each command in the table runs once: those processed by an earlier run in `out_dir` are skipped.
    """
    tables = open_tables(
        spark,
        source,
        check=(
            [WORKLIST, *STAGED_TABLES] if call else [COMMANDS, WORKLIST, *STAGED_TABLES]
        ),
    )
    run = RunStore(spark, out_dir).run(run_id)
    if call:
        return all_outboxes(dispatch(tables, call, run, all_routes))
    return all_outboxes(
        dispatch_new_commands(tables, tables.stored(COMMANDS), run, all_routes)
    )


def rejected_calls(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish rejects for calls that would fail: commands with no route or invalid ids, and sweeps with no valid cap."""
    tables = open_tables(spark, source, check=[COMMANDS, WORKLIST])
    rejects = build_command_outputs(tables, tables.stored(COMMANDS))[
        REJECTS
    ]().unionByName(build_cap_rejects(get_cap_setting(tables.read(WORKLIST)), BRANCHES))
    return RunStore(spark, out_dir).publish(run_id, {REJECTS: rejects}).read(REJECTS)


def run_log(
    spark: SparkSession,
    source: Source,
    *,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish only the command and sweep log lines: one per bureau request and one per empty backlog."""
    tables = open_tables(
        spark, source, check=[COMMANDS, WORKLIST, TRACKING, *STAGED_TABLES]
    )
    log_lines = replay.build_request_log(
        build_command_outputs(tables, tables.stored(COMMANDS))[BUREAU_OUTBOX]()
    )
    # A sweep with an invalid cap fails before checking its backlog.
    if get_cap_setting(tables.read(WORKLIST)).first().error_code is None:
        log_lines = log_lines.unionByName(
            build_empty_backlog_log(
                compute_backlog_gates(match_backlog(tables, policy, BRANCHES), BRANCHES)
            )
        )
    return RunStore(spark, out_dir).publish(run_id, {RUN_LOG: log_lines}).read(RUN_LOG)
