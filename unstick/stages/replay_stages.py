"""Diagnostic stages for each step from a support command to its outbox rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import branches, routing
from unstick.operators import replay
from unstick.operators.joins import lookup
from unstick.plans.dispatch import build_command_outputs
from unstick.sources.runs import RunStore
from unstick.sources.schemas import (
    BUREAU_OUTBOX,
    BUREAU_PAYLOAD,
    COMMANDS,
    CONTRACT_OUTBOX,
    MESSAGE_OUTBOX,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, Tables, open_tables

_KEY = ("entity_id", "sistema_origem")


def classify_command(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each command by job and mode, dropping commands with an unknown option."""
    commands_df = open_tables(spark, source).read(COMMANDS)
    return commands_df.withColumns(
        {"job": routing.command_job(), "mode": routing.command_mode()}
    ).dropna(subset="job")


def route_entity_type(spark: SparkSession, source: Source) -> DataFrame:
    """Map each message command to the queue for its entity type, or null if there is none."""
    commands_df = open_tables(spark, source).read(
        COMMANDS, routing.selects_job("messages")
    )
    return commands_df.select(
        "command_id", "tipo", routing.message_route("tipo").alias("route")
    )


def route_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Map each worklist key to the contract handler for its origin, or null if it would be skipped."""
    keys_df = replay.get_worklist_keys(open_tables(spark, source).read(WORKLIST))
    return keys_df.withColumn("route", routing.contract_route("origin"))


def route_origin_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Map each single-key contract command to its handler, or null if it would be rejected."""
    keys_df = replay.get_single_keys(
        open_tables(spark, source).read(COMMANDS, routing.selects_job("contracts"))
    )
    return keys_df.select(
        "command_id",
        "origin",
        routing.single_key_contract_route("origin").alias("route"),
    )


def semi_join_case(
    spark: SparkSession, source: Source, *, case: str | None = defaults.CASE
) -> DataFrame:
    """Return the registrations of any status whose ID is in the worklist for a case."""
    tables = open_tables(spark, source)
    return replay.filter_by_listed_ids(
        tables.registrations(), replay.get_worklist_keys(tables.listed(case))
    )


def filter_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registrations of any status whose ID and origin match a single-key bureau command."""
    tables = open_tables(spark, source)
    return lookup(
        tables.registrations(),
        _read_bureau_keys(tables).select(*_KEY).distinct(),
        _KEY,
        "semi",
    )


def join_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Join each single-key bureau command to its pending registration counts per tax number."""
    tables = open_tables(spark, source)
    pending_counts_df = (
        tables.pending()
        .groupBy("entity_type", *_KEY, "cnpj")
        .agg(F.count("*").alias("pending_rows"))
    )
    return lookup(pending_counts_df, _read_bureau_keys(tables), _KEY, "inner")


def union_branches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests for a replay of all worklist IDs. A tax number in two branches is requested in both."""
    tables = open_tables(spark, source)
    matched_df = replay.filter_by_listed_ids(
        tables.pending(), replay.get_worklist_keys(tables.read(WORKLIST))
    )
    return replay.deduplicate_requests(replay.filter_replayable(matched_df))


def max_request_cpf(spark: SparkSession, source: Source) -> DataFrame:
    """Return the max request ID per tax number and organisation for pending individual customers in the worklist."""
    return _filter_by_branch(union_branches(spark, source), branches.CUSTOMER_CPF)


def max_request_cnpj(spark: SparkSession, source: Source) -> DataFrame:
    """Return the max request ID per tax number and organisation for pending company customers in the worklist."""
    return _filter_by_branch(union_branches(spark, source), branches.CUSTOMER_CNPJ)


def max_request_establishment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the max request ID per tax number and organisation for pending establishments in the worklist."""
    return _filter_by_branch(union_branches(spark, source), branches.ESTABLISHMENT)


def bureau_payload(spark: SparkSession, source: Source) -> DataFrame:
    """Build the full bureau payload for each request from `union_branches`."""
    return (
        union_branches(spark, source)
        .withColumns(branches.payload_fields())
        .select(*BUREAU_PAYLOAD)
    )


def birth_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests from `union_branches`, adding the placeholder birth date for individuals."""
    return union_branches(spark, source).withColumn(
        "person_birth_date", branches.birth_date()
    )


def concat_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests from `union_branches`, adding the run log message for each."""
    return union_branches(spark, source).withColumn(
        "message", branches.request_log_message()
    )


def sink_messages(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish only the message outbox for the commands and return the stored rows."""
    return _publish_outbox(open_tables(spark, source), MESSAGE_OUTBOX, out_dir, run_id)


def sink_contracts(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish only the contract outbox for the commands and return the stored rows."""
    return _publish_outbox(open_tables(spark, source), CONTRACT_OUTBOX, out_dir, run_id)


def sink_bureau_requests(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish only the bureau outbox for the commands and return the stored rows."""
    return _publish_outbox(open_tables(spark, source), BUREAU_OUTBOX, out_dir, run_id)


def _read_bureau_keys(tables: Tables) -> DataFrame:
    keys_df = replay.get_single_keys(
        tables.read(COMMANDS, routing.selects_job("bureau"))
    )
    return keys_df.selectExpr("command_id", "entity_id", "origin AS sistema_origem")


def _filter_by_branch(requests: DataFrame, branch: branches.Branch) -> DataFrame:
    return requests.filter(F.col("branch") == branch.name).drop("branch")


def _publish_outbox(
    tables: Tables, outbox: Table, out_dir: str | None, run_id: str | None
) -> DataFrame:
    outbox_df = build_command_outputs(tables, tables.stored(COMMANDS))[outbox]
    return (
        RunStore(tables.spark, out_dir)
        .publish(run_id, {outbox: outbox_df})
        .read(outbox)
    )
