"""Replay jobs: resend messages, contracts or bureau requests for a support case or for single keys.

Each job publishes one run in `out_dir` and returns that run's outbox. Jobs are idempotent: rerunning with the same
`run_id` writes nothing and returns the same rows.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import codes
from unstick.functions.branches import payload_fields
from unstick.functions.routing import is_by_key, selects_job
from unstick.operators import replay
from unstick.plans.dispatch import SupportCommand, publish_with_log
from unstick.sources.runs import Run, RunOptions, RunStore
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    BUREAU_PAYLOAD,
    COMMANDS,
    CONTRACT_OUTBOX,
    MESSAGE_OUTBOX,
    REJECTS,
    STAGED_TABLES,
    WORKLIST,
)
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize


def messages_by_case(
    spark: SparkSession,
    source: Source,
    *,
    case: str | None = defaults.CASE,
    entity_type: str | None = codes.CUSTOMER,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Republish one queue message per worklist row of a case.

    If the entity type has no queue, nothing is sent, and a single reject is written if the case has any rows.
    """
    worklist_df = open_tables(spark, source, check=[WORKLIST]).listed(case)
    keys_df = replay.get_worklist_keys(worklist_df).withColumn(
        "tipo", F.lit(entity_type).cast("string")
    )
    outputs = {MESSAGE_OUTBOX: replay.route_messages(keys_df)}
    if entity_type not in codes.ENTITY_TYPES and case:
        command = SupportCommand("messages", entity_type=entity_type, case=case)
        outputs[REJECTS] = replay.build_route_rejects(
            command.as_commands(spark), worklist_df
        )
    run = RunStore(spark, out_dir).publish(run_id, outputs)
    return run.read(MESSAGE_OUTBOX).select("route", "origin", "entity_id")


def messages_by_key(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Republish one queue message per single-key command, and reject those with an unknown entity type."""
    commands_df = _read_single_key_commands(
        open_tables(spark, source, check=[COMMANDS]), "messages"
    )
    outputs = {
        MESSAGE_OUTBOX: replay.route_messages(replay.get_single_keys(commands_df)),
        REJECTS: replay.build_route_rejects(commands_df),
    }
    return (
        RunStore(spark, out_dir)
        .publish(run_id, outputs)
        .read(MESSAGE_OUTBOX)
        .drop("case_tag")
    )


def contracts_by_case(
    spark: SparkSession,
    source: Source,
    *,
    case: str | None = defaults.CASE,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Route each contract of a case to its origin's handler. Origins without a handler are skipped silently."""
    keys_df = replay.get_worklist_keys(
        open_tables(spark, source, check=[WORKLIST]).listed(case)
    )
    run = RunStore(spark, out_dir).publish(
        run_id, {CONTRACT_OUTBOX: replay.route_contracts(keys_df)}
    )
    return run.read(CONTRACT_OUTBOX).select("route", "origin", "contract_id")


def contracts_by_key(
    spark: SparkSession,
    source: Source,
    *,
    all_routes: bool = False,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Route the contract of each single-key command, and reject those without a handler.

    Only the NGAT handler accepts single keys, unless `all_routes` enables the other two.
    """
    commands_df = _read_single_key_commands(
        open_tables(spark, source, check=[COMMANDS]), "contracts"
    )
    outputs = {
        CONTRACT_OUTBOX: replay.route_contracts(
            replay.get_single_keys(commands_df), all_routes
        ),
        REJECTS: replay.build_route_rejects(commands_df, all_routes=all_routes),
    }
    return (
        RunStore(spark, out_dir)
        .publish(run_id, outputs)
        .read(CONTRACT_OUTBOX)
        .drop("case_tag")
    )


def contracts_by_key_all_routes(
    spark: SparkSession, source: Source, **options: Unpack[RunOptions]
) -> DataFrame:
    """Run `contracts_by_key` with all three handlers enabled."""
    return contracts_by_key(spark, source, all_routes=True, **options)


def bureau_by_case(
    spark: SparkSession,
    source: Source,
    *,
    case: str | None = defaults.CASE,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resend bureau requests for the pending registrations whose id is in a case, regardless of origin."""
    tables = open_tables(spark, source, check=[WORKLIST, *STAGED_TABLES])
    # Materialize the ids before joining them to both staged tables. Otherwise a malformed id could fail both joins
    # at once, and Spark would wrap the two errors in an exception of its own.
    ids_df = materialize(
        replay.get_worklist_keys(tables.listed(case)).select("entity_id").distinct()
    )
    matched_df = replay.filter_by_listed_ids(tables.pending(), ids_df)
    requests_df = replay.deduplicate_requests(
        replay.filter_replayable(matched_df)
    ).withColumn("case_tag", F.lit(case))
    return _publish_requests(RunStore(spark, out_dir).run(run_id), requests_df).select(
        *BUREAU_PAYLOAD
    )


def bureau_by_key(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resend bureau requests for the pending registrations matching each single-key command's id and origin."""
    tables = open_tables(spark, source, check=[COMMANDS, *STAGED_TABLES])
    requests_df = replay.build_command_requests(
        _read_single_key_commands(tables, "bureau"), tables.pending()
    )
    outbox_df = _publish_requests(RunStore(spark, out_dir).run(run_id), requests_df)
    return outbox_df.select("command_id", *BUREAU_PAYLOAD)


def bureau_all_cases(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resend bureau requests as `bureau_by_case` does, for every worklist case in one scan of the staged tables."""
    tables = open_tables(spark, source, check=[WORKLIST, *STAGED_TABLES])
    case_keys_df = (
        replay.get_worklist_keys(tables.read(WORKLIST)).drop("origin").distinct()
    )
    requests_df = replay.build_list_requests(
        tables.pending(), case_keys_df, ["case_tag"]
    )
    outbox_df = _publish_requests(RunStore(spark, out_dir).run(run_id), requests_df)
    return outbox_df.select(*requests_df.columns)


def _read_single_key_commands(tables: Tables, job: str) -> DataFrame:
    return tables.read(COMMANDS, selects_job(job)).filter(is_by_key())


def _publish_requests(run: Run, requests: DataFrame) -> DataFrame:
    return publish_with_log(
        run.write({BUREAU_OUTBOX: requests.withColumns(payload_fields())})
    ).read(BUREAU_OUTBOX)
