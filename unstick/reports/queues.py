"""Read-only previews of each sweep stage. No requests are sent and no rows are stamped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import (
    BRANCHES,
    CUSTOMER_BRANCHES,
    ESTABLISHMENT,
    Branch,
    number_type,
)
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null
from unstick.operators.backlog import (
    SEND_ORDER,
    compute_backlog_gates,
    match_backlog,
    build_resend_queue,
    sum_by_branch,
)
from unstick.operators.cap import get_cap_setting
from unstick.operators.joins import lookup
from unstick.operators.ordered import repeat_rows, with_row_offsets
from unstick.operators.requests import (
    get_latest_requests,
    filter_open_requests,
    get_waiting_requests,
)
from unstick.operators.survivors import deduplicate_customers
from unstick.sources.schemas import CUSTOMERS, ESTABLISHMENTS, TRACKING, WORKLIST
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize


def sweep_cap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the per-sweep send limit, with an error code if the setting is missing or duplicated."""
    return get_cap_setting(open_tables(spark, source).read(WORKLIST))


def backlog_gates(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return each sweep's backlog count of (registration, unanswered request) pairs, and whether it may run."""
    return compute_backlog_gates(
        match_backlog(open_tables(spark, source), policy, BRANCHES), BRANCHES
    )


def latest_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest tracking rows for each tax number, including ties."""
    return get_latest_requests(open_tables(spark, source).read(TRACKING))


def open_requests(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return one resendable request per tax number and type, with the count of tied rows."""
    waiting = get_waiting_requests(open_tables(spark, source).lookback(policy), policy)
    return filter_open_requests(waiting).selectExpr(
        "third_party_number",
        "third_party_type",
        "request_date",
        "request_id",
        "open_rows AS tied_rows",
    )


def customer_survivors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer rows whose id survives deduplication by tax number, status and origin."""
    survivors = deduplicate_customers(
        open_tables(spark, source).registrations(CUSTOMERS)
    )
    return survivors.withColumnRenamed("entity_id", CUSTOMERS.id_column).drop(
        "entity_type"
    )


def establishment_survivors(spark: SparkSession, source: Source) -> DataFrame:
    """Flag which deduplication rules keep each combination of establishment id, tax number and status.

    The backlog gate keeps the highest id per tax number; the deduplicated sweep, per tax number and status.
    """
    id_counts = (
        open_tables(spark, source)
        .read(ESTABLISHMENTS)
        .filter(all_not_null("estabelecimento_id", "cnpj"))
        .groupBy("estabelecimento_id", "cnpj", "status_processamento")
        .agg(F.count("*").alias("row_count"))
    )
    dedup_keys = ["cnpj", "status_processamento"]
    max_id_by_status = id_counts.groupBy(*dedup_keys).agg(
        F.max("estabelecimento_id").alias("status_id")
    )
    max_id_by_number = id_counts.groupBy("cnpj").agg(
        F.max("estabelecimento_id").alias("gate_id")
    )
    return lookup(
        id_counts,
        lookup(max_id_by_status, max_id_by_number, ["cnpj"]),
        dedup_keys,
        "inner",
    ).selectExpr(
        *id_counts.columns,
        "estabelecimento_id = gate_id AS gate_survivor",
        "estabelecimento_id = status_id AS status_survivor",
    )


def customer_resend_queue(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return every due customer resend with its position in its branch's queue."""
    return _build_ranked_queue(open_tables(spark, source), policy, CUSTOMER_BRANCHES)


def establishment_resend_queue(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return every due establishment resend with its queue position, ignoring the backlog gate."""
    return _build_ranked_queue(
        open_tables(spark, source), policy, [ESTABLISHMENT]
    ).drop("branch")


def _build_ranked_queue(
    tables: Tables, policy: RetryPolicy, branches: Sequence[Branch]
) -> DataFrame:
    queue = build_resend_queue(
        materialize(match_backlog(tables, policy, branches).filter("sendable"))
    )
    ranked = repeat_rows(with_row_offsets(queue, ["branch"], SEND_ORDER))
    return ranked.selectExpr(*queue.columns, "rows_before + 1 AS queue_position")


def sweep_dry_run(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Count open tax numbers, backlog pairs, and due, sent and remaining rows for each sweep in isolation."""
    tables = open_tables(spark, source)
    max_sends = int(get_cap_setting(tables.read(WORKLIST)).first().max_sends)
    waiting = materialize(get_waiting_requests(tables.lookback(policy), policy))
    matches = materialize(match_backlog(tables, policy, BRANCHES, waiting=waiting))
    open_numbers = (
        filter_open_requests(waiting)
        .withColumn("branch", F.explode(F.lit([branch.name for branch in BRANCHES])))
        .filter(F.col("third_party_type") == number_type())
    )
    partial_counts = (
        open_numbers.selectExpr("branch", "1 AS open_numbers")
        .unionByName(
            matches.selectExpr("branch", "gate_pairs AS backlog_count"),
            allowMissingColumns=True,
        )
        .unionByName(
            build_resend_queue(matches).selectExpr("branch", "1 AS due_rows"),
            allowMissingColumns=True,
        )
    )
    return (
        sum_by_branch(partial_counts, BRANCHES)
        .selectExpr(
            "*",
            f"CAST(if(backlog_count > 0, least(due_rows, {max_sends}), 0) AS BIGINT) AS sent_rows",
        )
        .selectExpr("*", "due_rows - sent_rows AS left_rows")
    )
