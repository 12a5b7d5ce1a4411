"""Reports on registrations that the sweeps skip, and on their redundant resends and updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import (
    BRANCHES,
    CUSTOMER_BRANCHES,
    ESTABLISHMENT,
    Branch,
    number_type,
    sweep_branch,
)
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_answered, is_pending
from unstick.operators.answers import with_subsequent_answers
from unstick.operators.joins import lookup
from unstick.operators.requests import (
    filter_dated_requests,
    get_latest_request_dates,
    get_latest_requests,
    filter_open_requests,
    get_waiting_requests,
)
from unstick.operators.stamps import get_rows_to_stamp
from unstick.operators.survivors import CUSTOMER_DEDUP_KEYS, get_customer_survivor_ids
from unstick.plans.sweep_run import Sweep
from unstick.sources.runs import RunStore
from unstick.sources.schemas import ANSWERS, CUSTOMERS, TRACKING
from unstick.sources.tables import Source, Tables, open_tables
from unstick.sources.workspace import materialize, new_scratch_dir


def customer_skip_reasons(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Label each pending customer row with the first rule that excludes it from the sweeps, or "eligible"."""
    tables = open_tables(spark, source)
    pending = tables.pending(CUSTOMERS)
    classified = pending.withColumn("branch", sweep_branch()).withColumn(
        "third_party_type", number_type()
    )
    open_numbers = filter_open_requests(
        get_waiting_requests(tables.lookback(policy), policy)
    ).selectExpr("third_party_number AS cnpj", "third_party_type", "open_rows")
    enriched = lookup(
        classified, get_customer_survivor_ids(pending), CUSTOMER_DEDUP_KEYS
    )
    enriched = lookup(enriched, open_numbers, ["cnpj", "third_party_type"])
    reason = (
        F.when(~all_not_null("entity_id", "cnpj"), "no_key")
        .when(F.isnull("branch"), "bad_type")
        .when(~policy.covers("sistema_origem"), "excluded_origin")
        .when(
            F.isnull("last_update_date") | ~policy.in_lookback("last_update_date"),
            "stale",
        )
        .when(F.expr("survivor_id > entity_id"), "not_survivor")
        .when(policy.retry_missed(), "stranded")
        .when(~policy.retry_due(), "sent_today")
        .when(F.isnull("open_rows"), "no_open_request")
        .otherwise("eligible")
    )
    return enriched.select(
        F.col("entity_id").alias("cliente_id"),
        "cnpj",
        "org_id",
        "sistema_origem",
        reason.alias("reason"),
    )


def stranded_registrations(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return pending, unanswered registrations that missed a daily retry and so will never be due again."""
    tables = open_tables(spark, source)
    missed_retries = (
        tables.pending()
        .filter(all_not_null("entity_id", "cnpj") & policy.retry_missed())
        .groupBy("entity_type", "entity_id", "cnpj")
        .agg(F.max("program_update_date").alias("last_stamp"))
        .withColumn("days_idle", policy.age_in_days("last_stamp"))
    )
    unanswered = get_latest_request_dates(tables.read(TRACKING)).filter("NOT answered")
    return lookup(
        missed_retries,
        unanswered.selectExpr("third_party_number AS cnpj", "request_date"),
        ["cnpj"],
        "inner",
    )


def masked_requests(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return tax numbers whose resendable requests are all superseded, and why the latest row is not resendable."""

    def latest_date_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("request_date")))

    latest_date = F.max("request_date")
    reason = (
        F.when(latest_date_where(is_answered()) == latest_date, "answered")
        .when(
            latest_date_where(~policy.covers("subsystem_source")) == latest_date,
            "excluded_sender",
        )
        .otherwise("bad_type")
    )
    is_resendable = policy.resendable()
    return (
        filter_dated_requests(open_tables(spark, source).lookback(policy))
        .groupBy("third_party_number")
        .agg(
            F.count_if(is_resendable).alias("hidden_rows"),
            latest_date_where(is_resendable).alias("hidden_date"),
            latest_date.alias("newest_date"),
            reason.alias("reason"),
        )
        .filter("hidden_date < newest_date")
    )


def shadowed_customers(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return origins and tax numbers where deduplication drops due customers for a higher id that is not due."""
    is_due = (
        sweep_branch().isNotNull()
        & policy.in_lookback("last_update_date")
        & policy.retry_due()
    )
    return (
        open_tables(spark, source)
        .pending(CUSTOMERS)
        .filter(
            all_not_null("entity_id", "cnpj", "last_update_date")
            & policy.covers("sistema_origem")
        )
        .groupBy("sistema_origem", "cnpj", "entity_id")
        .agg(F.bool_or(is_due).alias("is_due"))
        .groupBy("sistema_origem", "cnpj")
        .agg(
            F.max("entity_id").alias("survivor_id"),
            F.count_if("is_due").alias("hidden_ids"),
            F.expr("max(if(is_due, entity_id, NULL)) AS best_hidden_id"),
        )
        .filter("best_hidden_id < survivor_id")
    )


def collateral_stamps(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Count customer rows that the daily run stamps only because their id is sent with another tax number or org."""
    tables = open_tables(spark, source)
    requests = _dry_run_sweeps(tables, policy, CUSTOMER_BRANCHES)
    join_keys = ["cliente_id", "cnpj", "org_id"]
    stamped_counts = (
        get_rows_to_stamp(tables.read(CUSTOMERS), CUSTOMERS, requests, policy)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("stamped_rows"),
            F.count_if(is_pending()).alias("pending_rows"),
        )
    )
    sent_keys = (
        requests.select("entity_id", "third_party_number", "org_id")
        .distinct()
        .toDF(*join_keys)
    )
    return lookup(stamped_counts, sent_keys, join_keys, "anti", nulls_match=True)


def numbers_resent_twice(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return tax numbers sent more than once in the daily run, with the surplus over one request per organisation."""
    is_establishment = F.col("branch") == ESTABLISHMENT.name
    return (
        _dry_run_sweeps(open_tables(spark, source), policy, BRANCHES)
        .groupBy("third_party_number")
        .agg(
            F.count_if(~is_establishment).alias("customer_requests"),
            F.count_if(is_establishment).alias("establishment_requests"),
            # Wrap org_id in a struct so that NULL counts as a distinct value.
            F.count_distinct(F.struct("org_id")).alias("orgs"),
        )
        .filter("customer_requests + establishment_requests > 1")
        .selectExpr("*", "customer_requests + establishment_requests - orgs AS surplus")
    )


def needless_resends(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return open requests that have a bureau answer which was never recorded in the tracking table."""
    tables = open_tables(spark, source)
    open_requests = materialize(
        get_latest_requests(tables.lookback(policy))
        .filter(policy.resendable() & all_not_null("request_id"))
        .select("third_party_number", "request_id", "request_date")
    )
    answers = materialize(
        lookup(
            tables.read(ANSWERS),
            open_requests.select("request_id").distinct(),
            ["request_id"],
            "semi",
        )
        .filter(is_answered())
        .select("answer_id", "request_id", "answered_at")
        .distinct()
    )
    return with_subsequent_answers(open_requests, answers).filter("answers > 0")


def _dry_run_sweeps(
    tables: Tables, policy: RetryPolicy, branches: Sequence[Branch]
) -> DataFrame:
    """Return the requests that the sweeps would send, using a scratch run that is never stamped or published."""
    run = RunStore(tables.spark, new_scratch_dir(tables.spark)).run()
    return Sweep(tables, run, policy, branches).save_requests().requests()
