"""Reports on registrations and their reconciliation with the request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import (
    all_not_null,
    is_answered,
    is_pending,
    is_pending_change,
    is_valid_change,
)
from unstick.functions.text import is_placeholder, is_well_formed, normalize_tax_number
from unstick.operators.components import with_component
from unstick.operators.feed import CHANGE_ORDER
from unstick.operators.joins import many_to_many_join, lookup
from unstick.operators.ordered import after, before, with_running
from unstick.operators.requests import filter_dated_requests
from unstick.sources.schemas import CUSTOMERS, FEED, REGISTRATION_KEY, TRACKING
from unstick.sources.tables import Source, open_tables
from unstick.sources.workspace import materialize


def misspelt_tax_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of staged and requested tax numbers that match only after normalization.

    The sweeps' exact match misses these pairs. Both sides are pre-aggregated by raw value, so only distinct
    values are joined, and a normalized key with many variants is joined in blocks to handle skew.
    """

    def count_variants(df: DataFrame, number_col: str, count_col: str) -> DataFrame:
        counts = df.groupBy(number_col).agg(F.count("*").alias(count_col))
        return counts.withColumn("core", normalize_tax_number(number_col))

    tables = open_tables(spark, source)
    staged = count_variants(tables.registrations(), "cnpj", "registrations")
    requested = materialize(
        count_variants(tables.read(TRACKING), "third_party_number", "requests")
    )
    return (
        many_to_many_join(staged, requested, ["core"])
        .filter("cnpj <> third_party_number")
        .select("cnpj", "third_party_number", "registrations", "requests")
    )


def reconcile_tax_numbers(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return counts and an overall state for each tax number in the staging tables or request history."""
    tables = open_tables(spark, source)
    staged = tables.registrations().select(
        F.col("cnpj").alias("tax_number"),
        (F.col("entity_type") == CUSTOMERS.entity_type).alias("is_customer"),
        is_pending().alias("is_pending"),
    )
    requested = tables.read(TRACKING).select(
        F.col("third_party_number").alias("tax_number"),
        "request_date",
        is_answered().alias("answered"),
    )
    state = (
        F.when(F.expr("staged_rows = 0"), "unregistered")
        .when(F.expr("pending_customers + pending_establishments = 0"), "settled")
        .when(F.isnull("newest_request_date"), "never_requested")
        .when(F.expr("newest_answered_date = newest_request_date"), "answered")
        .when(policy.in_lookback("newest_request_date"), "waiting")
        .otherwise("expired")
    )
    return (
        staged.unionByName(requested, allowMissingColumns=True)
        .filter(all_not_null("tax_number"))
        .groupBy("tax_number")
        .agg(
            F.expr("count_if(is_pending AND is_customer) AS pending_customers"),
            F.expr(
                "count_if(is_pending AND NOT is_customer) AS pending_establishments"
            ),
            F.expr("count(answered) AS requests"),
            F.expr("max(request_date) AS newest_request_date"),
            F.expr("max(if(answered, request_date, NULL)) AS newest_answered_date"),
            F.expr("count(is_customer) AS staged_rows"),
        )
        .withColumn("state", state)
        .drop("newest_answered_date", "staged_rows")
    )


def request_id_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending registrations whose request id, used by replays, is not the latest for their tax number."""
    tables = open_tables(spark, source)
    tracking = tables.read(TRACKING).withColumnRenamed("third_party_number", "cnpj")
    pending = tables.pending().filter(all_not_null("entity_id", "cnpj"))
    registrations = pending.select(
        "entity_type", "entity_id", "cnpj", "request_id"
    ).distinct()
    sent_requests = materialize(
        lookup(
            tracking, pending.select("request_id").distinct(), ["request_id"], "semi"
        )
        .groupBy("cnpj", "request_id")
        .agg(F.max("request_date").alias("sent_at"))
    )
    known_ids = sent_requests.selectExpr("request_id", "true AS id_known").distinct()
    latest_requests = (
        tracking.filter(all_not_null("request_date"))
        .groupBy("cnpj")
        .agg(F.max(F.struct("request_date", "request_id")).alias("newest"))
    )
    joined = lookup(
        registrations,
        sent_requests.withColumn("pair_known", F.lit(True)),
        ["cnpj", "request_id"],
    )
    joined = lookup(joined, latest_requests, ["cnpj"]).filter(
        "(sent_at = newest.request_date) IS NOT TRUE"
    )
    return lookup(joined, known_ids, ["request_id"]).selectExpr(
        *registrations.columns,
        "CASE WHEN request_id IS NULL THEN 'missing' WHEN id_known IS NULL THEN 'unknown'"
        " WHEN pair_known IS NULL THEN 'other_number' ELSE 'superseded' END AS problem",
        "newest.request_id AS newest_request_id",
    )


def requests_around_update(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last request before and the first at or after each pending customer's last update.

    Changes and requests are unioned into one timeline per tax number to avoid a range join.
    """
    tables = open_tables(spark, source)
    changes = (
        tables.pending(CUSTOMERS)
        .filter(all_not_null("entity_id", "cnpj", "last_update_date"))
        .selectExpr(
            "cnpj", "last_update_date AS moment", "false AS is_request", "entity_id"
        )
    )
    requests = filter_dated_requests(tables.read(TRACKING)).selectExpr(
        "third_party_number AS cnpj",
        "request_date AS moment",
        "true AS is_request",
        "request_id",
    )
    timeline = with_running(
        changes.unionByName(requests, allowMissingColumns=True),
        ["cnpj"],
        ["moment", "is_request", "entity_id"],
        collapse=lambda df: df.groupBy(*changes.columns).agg(
            F.max("request_id").alias("request_id")
        ),
        previous_request_date=before(F.max, F.expr("if(is_request, moment, NULL)")),
        next_request=after(
            F.min, F.expr("if(is_request, struct(moment, request_id), NULL)")
        ),
    )
    return timeline.filter("NOT is_request").selectExpr(
        "entity_id AS cliente_id",
        "cnpj",
        "moment AS last_update_date",
        "previous_request_date",
        "next_request.moment AS next_request_date",
        "next_request.request_id AS next_request_id",
    )


def pending_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each registration's pending intervals from the change feed; `ended_at` is null while still pending.

    Pending changes belong to the same interval if they share the same next non-pending change.
    """
    changes = (
        open_tables(spark, source)
        .read(FEED)
        .filter(is_valid_change())
        .select(
            *REGISTRATION_KEY, *CHANGE_ORDER, is_pending_change().alias("is_pending")
        )
    )
    sort_key = F.struct(*CHANGE_ORDER)
    end_change = after(F.min, F.when(~F.col("is_pending"), sort_key))
    return (
        with_running(
            changes,
            REGISTRATION_KEY,
            CHANGE_ORDER,
            collapse=lambda df: df.distinct(),
            ending=end_change,
        )
        .filter("is_pending")
        .groupBy(*REGISTRATION_KEY, "ending")
        .agg(F.min(sort_key).alias("opening"), F.count("*").alias("changes"))
        .selectExpr(
            "opening.change_id AS first_change_id",
            *REGISTRATION_KEY,
            "opening.last_update_date AS started_at",
            "ending.last_update_date AS ended_at",
            "changes",
        )
    )


def backlog_aging(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Roll up pending registrations by entity type, source system and age; `depth` counts the grouping columns."""
    age_days = policy.age_in_days("last_update_date")
    age_band = (
        F.when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days > 30, "31+")
        .otherwise("unknown")
    )
    rollup_cols = ["entity_type", "sistema_origem", "age_band"]
    return (
        open_tables(spark, source)
        .pending()
        .withColumn("age_band", age_band)
        .rollup(*rollup_cols)
        .agg(
            F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
            F.count("*").alias("pending_rows"),
            F.count_distinct("cnpj").alias("numbers"),
            F.expr("count_if(program_update_date IS NULL) AS never_stamped"),
        )
        .select("depth", *rollup_cols, "pending_rows", "numbers", "never_stamped")
    )


def customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers (id and source system) into connected components linked by shared tax numbers.

    Malformed and placeholder tax numbers create no edges, as they would merge unrelated customers.
    """
    is_valid_number = is_well_formed("cnpj") & ~is_placeholder("cnpj")
    edges = materialize(
        open_tables(spark, source)
        .read(CUSTOMERS)
        .filter(all_not_null("cliente_id"))
        .select(
            F.struct("cliente_id", "sistema_origem").alias("customer"),
            F.when(is_valid_number, F.col("cnpj")).alias("number"),
        )
        .distinct()
    )
    members = materialize(with_component(edges, "number", "customer"))
    clusters = (
        members.filter(all_not_null("component"))
        .groupBy("component")
        .agg(
            F.min("number").alias("first_number"),
            F.max("customer.cliente_id").alias("highest_id"),
            F.count_distinct("customer").alias("cluster_customers"),
            F.count_distinct("number").alias("cluster_numbers"),
        )
    )
    customers = members.groupBy("customer").agg(F.max("component").alias("component"))
    return lookup(customers, clusters, ["component"]).selectExpr(
        "customer.*",
        "first_number",
        "coalesce(highest_id, customer.cliente_id) AS highest_id",
        "coalesce(cluster_customers, 1) AS cluster_customers",
        "coalesce(cluster_numbers, 0) AS cluster_numbers",
    )
