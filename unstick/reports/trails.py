"""Audit trail reports that track individual requests and tax numbers over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unstick.functions.predicates import all_not_null, is_answered
from unstick.operators.answers import with_subsequent_answers
from unstick.operators.joins import many_to_many_join, lookup
from unstick.operators.ordered import before, with_running
from unstick.plans.dispatch import build_command_outputs
from unstick.sources.runs import Outputs, RunStore
from unstick.sources.schemas import (
    ANSWERS,
    BUREAU_OUTBOX,
    COMMANDS,
    CUSTOMERS,
    ESTABLISHMENTS,
    FEED,
    TRACKING,
    Table,
)
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize

TIMELINE = Table(
    "tax_number_timeline",
    {
        "tax_number": "string",
        "place": "bigint",
        "happened_at": "timestamp_ntz",
        "kind": "string",
        "source_id": "bigint",
        "waiting_since": "timestamp_ntz",
    },
)

# Sessionization key: groups a tax number's events after one answer, up to and including the next.
_SPELL = ("tax_number", "answers_ahead")


def follow_up_replays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each support command's bureau requests with their first answer since submission and an outcome.

    The outcome is `needless` if the request was answered before the command, and `untraceable` if the request id
    or submission time is null.
    """
    tables = open_tables(spark, source)
    commands = tables.read(COMMANDS)
    requests = materialize(
        build_command_outputs(tables, commands)[BUREAU_OUTBOX]()
        .select("command_id", "branch", "third_party_number", "org_id", "request_id")
        .transform(
            lookup,
            commands.selectExpr("command_id", "submitted_at AS request_date"),
            ["command_id"],
        )
    )
    valid_answers = (
        tables.read(ANSWERS)
        .filter(all_not_null("answered_at") & is_answered())
        .select("request_id", "answered_at")
    )
    answers = materialize(
        lookup(
            valid_answers,
            requests.select("request_id").distinct(),
            ["request_id"],
            "semi",
        )
    )
    join_keys = ["request_id", "request_date"]
    next_answers = with_subsequent_answers(
        requests.select(*join_keys), answers
    ).selectExpr(*join_keys, "first_answered_at AS answered_at")
    earliest_answers = answers.groupBy("request_id").agg(
        F.min("answered_at").alias("earliest")
    )
    outcome = (
        F.when(~all_not_null(*join_keys), "untraceable")
        .when(F.expr("earliest < request_date"), "needless")
        .when(all_not_null("answered_at"), "answered")
        .otherwise("unanswered")
    )
    joined = lookup(
        lookup(requests, next_answers, join_keys), earliest_answers, ["request_id"]
    )
    return joined.withColumn("outcome", outcome).drop("request_date", "earliest")


def tax_number_timeline(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish an ordered timeline of change, stamp, request and answer events for each tax number.

    `waiting_since` is the time of the first request since the most recent answer, as of each event. Files are
    range-partitioned and sorted by tax number, so a point lookup reads only a few row groups.
    """

    def build_outputs() -> Outputs:
        timeline = with_running(
            _build_timeline_events(open_tables(spark, source)),
            ["tax_number"],
            ["happened_at", "kind_order", "source_id IS NULL", "source_id"],
            collapse=DataFrame.distinct,
            ahead=before(F.sum, F.lit(1)),
            answers_ahead=before(F.sum, F.expr("if(kind = 'answer', 1, NULL)")),
            in_key_ranges=True,
            finish_ordinary=_compute_waits_by_window,
            finish_hot=_compute_waits_by_lookup,
        )
        return {TIMELINE: timeline}

    return (
        RunStore(spark, out_dir)
        .run(run_id)
        .save(TIMELINE.name, build_outputs)
        .publish()
        .read(TIMELINE)
    )


def _with_position(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("place", F.zeroifnull("ahead") + 1).drop("ahead")


def _compute_waits_by_window(scanned: DataFrame) -> DataFrame:
    """Add `waiting_since` and sort without a shuffle, for tax numbers that each sit in a single partition."""
    window = (
        Window.partitionBy(*_SPELL)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_request_time = F.min(F.expr("if(kind = 'request', happened_at, NULL)")).over(
        window
    )
    result = _with_position(scanned).withColumn(
        "waiting_since", F.when(F.col("kind") != "answer", first_request_time)
    )
    # Sessions are consecutive in `place` order, so reusing the window's ordering avoids a second sort.
    return result.sortWithinPartitions(*_SPELL, "place")


def _compute_waits_by_lookup(scanned: DataFrame) -> DataFrame:
    """Add `waiting_since` and sort for hot keys, where even a single session may be too large for one task."""
    timeline = materialize(_with_position(scanned))
    first_requests = (
        timeline.filter("kind = 'request'")
        .groupBy(*_SPELL)
        .agg(
            F.min("place").alias("first_place"),
            F.min("happened_at").alias("first_time"),
        )
    )
    waiting_since = F.expr(
        "if(kind <> 'answer' AND first_place <= place, first_time, NULL)"
    )
    result = lookup(timeline, first_requests, _SPELL, nulls_match=True).withColumn(
        "waiting_since", waiting_since
    )
    return result.drop("first_place", "first_time").orderBy("tax_number", "place")


def _build_timeline_events(tables: Tables) -> DataFrame:
    tracking = tables.read(TRACKING)
    tax_numbers = materialize(
        tracking.select("request_id", "third_party_number")
        .filter(all_not_null("request_id"))
        .distinct()
    )
    answers = (
        tables.read(ANSWERS).select("request_id", "answered_at", "answer_id").distinct()
    )
    # Insertion order breaks ties between events with the same timestamp.
    events_by_kind = {
        "change": tables.read(FEED).select("cnpj", "last_update_date", "change_id"),
        "customer_stamp": tables.read(CUSTOMERS).select(
            "cnpj", "program_update_date", "cliente_id"
        ),
        "establishment_stamp": tables.read(ESTABLISHMENTS).select(
            "cnpj", "program_update_date", "estabelecimento_id"
        ),
        "request": tracking.select("third_party_number", "request_date", "request_id"),
        "answer": materialize(
            many_to_many_join(answers, tax_numbers, ["request_id"]).select(
                "third_party_number", "answered_at", "answer_id"
            )
        ),
    }
    event_dfs = (
        df.toDF("tax_number", "happened_at", "source_id").selectExpr(
            "*", f"'{kind}' kind", f"{order} kind_order"
        )
        for order, (kind, df) in enumerate(events_by_kind.items())
    )
    return reduce(DataFrame.union, event_dfs).filter(
        all_not_null("tax_number", "happened_at")
    )
