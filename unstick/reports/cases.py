"""Reports on support commands and the cases that they replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.predicates import all_not_null, is_pending
from unstick.functions.routing import (
    command_job,
    command_mode,
    contract_route,
    is_by_key,
    selects_job,
)
from unstick.functions.times import seconds_between
from unstick.operators import replay
from unstick.operators.components import with_component
from unstick.operators.joins import lookup
from unstick.operators.ordered import before, with_running
from unstick.operators.overlap import count_shared_elements
from unstick.sources.schemas import COMMANDS, WORKLIST
from unstick.sources.tables import Source, open_tables
from unstick.sources.workspace import materialize

_KEY = ("entity_id", "origin")


def command_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each command's job, mode, sent row count and outcome (sent, rejected, empty or ignored).

    Rows are counted once per case instead of being generated for every command.
    """
    tables = open_tables(spark, source)
    commands = tables.read(COMMANDS)
    worklist = tables.read(WORKLIST)
    case_sizes = (
        replay.get_worklist_keys(worklist)
        .groupBy("case_tag")
        .agg(
            F.count("*").alias("listed_rows"),
            F.count(contract_route("origin")).alias("routed_rows"),
        )
    )
    request_counts = (
        replay.build_selection_requests(
            commands.filter(selects_job("bureau")), tables.pending(), worklist
        )
        .groupBy(*replay.SELECTION)
        .agg(F.count("*").alias("requests"))
    )
    enriched = lookup(
        commands.select("*", *replay.selection_columns()), case_sizes, ["case_tag"]
    )
    enriched = lookup(enriched, request_counts, replay.SELECTION, nulls_match=True)
    is_unroutable = replay.is_unroutable()
    sent_rows = F.zeroifnull(
        F.when(is_unroutable | command_job().isNull(), 0)
        .when(selects_job("bureau"), F.col("requests"))
        .when(is_by_key(), 1)
        .when(selects_job("messages"), F.col("listed_rows"))
        .otherwise(F.col("routed_rows"))
    )
    outcome = (
        F.when(command_job().isNull(), "ignored")
        .when(sent_rows > 0, "sent")
        .when(is_unroutable & (is_by_key() | all_not_null("listed_rows")), "rejected")
        .otherwise("empty")
    )
    return enriched.select(
        "command_id",
        command_job().alias("job"),
        command_mode().alias("mode"),
        sent_rows.alias("sent_rows"),
        outcome.alias("outcome"),
    )


def repeated_commands(
    spark: SparkSession, source: Source, *, within_hours: int = 24
) -> DataFrame:
    """Return commands that duplicate an earlier one within `within_hours`, with the previous id and time gap."""
    commands = (
        open_tables(spark, source).read(COMMANDS).filter(all_not_null("submitted_at"))
    )
    order_columns = ["submitted_at", "command_id"]
    argument_columns = [
        column for column in COMMANDS.columns if column not in order_columns
    ]
    return (
        with_running(
            commands,
            argument_columns,
            order_columns,
            previous=before(F.max, F.struct(*order_columns)),
        )
        .filter(
            f"submitted_at - previous.submitted_at <= INTERVAL {within_hours} HOURS"
        )
        .select(
            "command_id",
            F.col("previous.command_id").alias("previous_command_id"),
            seconds_between("previous.submitted_at", "submitted_at").alias(
                "gap_seconds"
            ),
        )
    )


def contract_routes_per_case(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each case that would be routed to each contract handler or skipped."""
    keys = replay.get_worklist_keys(open_tables(spark, source).read(WORKLIST))
    route = F.col("route")
    return (
        keys.withColumn("route", contract_route("origin"))
        .groupBy("case_tag")
        .agg(
            *(
                F.count_if(route == name).alias(f"{name.lower()}_rows")
                for name in codes.CONTRACT_HANDLERS
            ),
            F.count_if(route.isNull()).alias("skipped_rows"),
        )
    )


def case_origin_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending registrations that a case's replay matches by id, but that it lists only under other origins."""
    tables = open_tables(spark, source)
    keys = replay.get_worklist_keys(tables.read(WORKLIST)).withColumnRenamed(
        "origin", "sistema_origem"
    )
    pending = (
        replay.filter_by_listed_ids(tables.pending(), keys)
        .groupBy("entity_type", "entity_id", "sistema_origem")
        .agg(F.count("*").alias("pending_rows"))
    )
    matched_by_id = lookup(
        pending, keys.select("case_tag", "entity_id").distinct(), ["entity_id"], "inner"
    )
    return lookup(matched_by_id, keys.distinct(), keys.columns, "anti").select(
        "case_tag", *pending.columns
    )


def case_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ids in each case that are pending, settled, or missing from both staging tables."""
    tables = open_tables(spark, source)
    keys = replay.get_worklist_keys(tables.read(WORKLIST))
    worklist_counts = keys.groupBy("case_tag", "entity_id").agg(
        F.count("*").alias("listings")
    )
    pending_counts = (
        tables.registrations()
        .groupBy("entity_id")
        .agg(F.count_if(is_pending()).alias("pending_rows"))
    )
    return (
        lookup(worklist_counts, pending_counts, ["entity_id"])
        .groupBy("case_tag")
        .agg(
            F.sum("listings").alias("listed_rows"),
            F.count("entity_id").alias("listed_ids"),
            F.expr("count_if(pending_rows > 0) AS pending_ids"),
            F.expr("count_if(pending_rows = 0) AS settled_ids"),
            F.expr("count(entity_id) - count(pending_rows) AS unknown_ids"),
        )
        .withColumn("pending_share", F.try_divide("pending_ids", "listed_ids"))
    )


def case_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of cases that share replay keys, with the shared key count and Jaccard similarity."""
    keys = (
        replay.get_worklist_keys(open_tables(spark, source).read(WORKLIST))
        .filter(all_not_null(*_KEY))
        .distinct()
    )
    case_sizes = keys.groupBy("case_tag").agg(F.count("*").alias("size"))
    return count_shared_elements(
        materialize(lookup(keys, case_sizes, ["case_tag"])), "case_tag", _KEY
    ).selectExpr(
        "case_tag_a AS case_a",
        "case_tag_b AS case_b",
        "shared AS shared_keys",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def linked_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each case to an incident: its connected component by shared keys, named after the lowest case tag."""
    entries = replay.get_worklist_keys(open_tables(spark, source).read(WORKLIST))
    # A row with an incomplete key keeps its case in the output but does not link it to other cases.
    keys = materialize(
        entries.select(
            "case_tag", F.when(all_not_null(*_KEY), F.struct(*_KEY)).alias("key")
        ).distinct()
    )
    members = materialize(with_component(keys, "case_tag", "key"))
    incidents = members.groupBy("component").agg(
        F.min("case_tag").alias("incident"),
        F.count_distinct("case_tag").alias("incident_cases"),
        F.count_distinct("key").alias("incident_keys"),
    )
    return lookup(members.drop("key").distinct(), incidents, ["component"]).drop(
        "component"
    )
