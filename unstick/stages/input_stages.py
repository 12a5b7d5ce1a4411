"""Diagnostic stages for input scans, normalisation and the initial filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions.branches import sweep_branch
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_unanswered
from unstick.operators.replay import get_worklist_keys
from unstick.sources.schemas import (
    CUSTOMERS,
    ESTABLISHMENTS,
    STAGED_TABLES,
    TRACKING,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, open_tables


def scan_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Read the worklist, validating the schema and converting empty strings to null."""
    return open_tables(spark, source, check=[WORKLIST]).read(WORKLIST)


def scan_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Read the staged customers, validating the schema and converting empty strings to null."""
    return open_tables(spark, source, check=[CUSTOMERS]).read(CUSTOMERS)


def scan_establishments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the staged establishments, validating the schema and converting empty strings to null."""
    return open_tables(spark, source, check=[ESTABLISHMENTS]).read(ESTABLISHMENTS)


def scan_tracking(spark: SparkSession, source: Source) -> DataFrame:
    """Read the request history, validating the schema and converting empty strings to null."""
    return open_tables(spark, source, check=[TRACKING]).read(TRACKING)


def empty_as_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls and empty strings (which are read as null) in each string column of the four main inputs."""
    tables = open_tables(spark, source)

    def count_null_and_empty(table: Table) -> DataFrame:
        counts = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count_if(F.isnull(name)).alias("null_values"),
                F.count_if(F.col(name) == "").alias("empty_values"),
            )
            for name, dtype in table.columns.items()
            if dtype == "string"
        ]
        return (
            tables.stored(table)
            .agg(F.array(*counts).alias("counts"))
            .select(F.inline("counts"))
        )

    return reduce(
        DataFrame.union, map(count_null_and_empty, (WORKLIST, *STAGED_TABLES, TRACKING))
    )


def coerce_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return the worklist keys with string IDs cast to numbers and unparseable values in `unreadable_id`."""
    return open_tables(spark, source).listings()


def project_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the worklist keys for each case, as read by a replay."""
    return get_worklist_keys(open_tables(spark, source).read(WORKLIST))


def filter_case(
    spark: SparkSession, source: Source, *, case: str | None = defaults.CASE
) -> DataFrame:
    """Return the worklist rows for a support case."""
    return open_tables(spark, source).listed(case)


def filter_pending(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer and establishment registrations awaiting a bureau answer."""
    return open_tables(spark, source).pending()


def filter_doc_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registrations whose document type is handled by a sweep, with that sweep's branch."""
    return (
        open_tables(spark, source)
        .registrations()
        .withColumn("branch", sweep_branch())
        .filter(all_not_null("branch"))
    )


def exclude_source(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the registrations from source systems covered by the sweeps."""
    return (
        open_tables(spark, source)
        .registrations()
        .filter(policy.covers("sistema_origem"))
    )


def filter_retry_due(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the registrations whose retry timestamp makes them eligible for a resend today."""
    return open_tables(spark, source).registrations(where=policy.retry_due())


def filter_unanswered(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests where both status columns are null."""
    return open_tables(spark, source).read(TRACKING).filter(is_unanswered())


def filter_lookback(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the requests in the lookback window."""
    return open_tables(spark, source).lookback(policy)


def run_clock(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Return the requests dated after the run timestamp. They rank as the latest, so they mask valid requests."""
    future_requests_df = open_tables(spark, source).read(
        TRACKING, F.col("request_date") > policy.clock()
    )
    return future_requests_df.withColumn("run_clock", policy.clock())


def days_ago(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Count unanswered requests by age in days, to show the effect of resizing the lookback window."""
    return (
        filter_unanswered(spark, source)
        .groupBy(
            policy.age_in_days("request_date").alias("days_ago"),
            policy.in_lookback("request_date").alias("in_lookback"),
        )
        .agg(F.count("*").alias("unanswered"))
    )


def trunc_day(
    spark: SparkSession, source: Source, *, policy: RetryPolicy = defaults.POLICY
) -> DataFrame:
    """Count pending registrations by the date of their retry timestamp, which alone determines if a retry is due."""
    return (
        filter_pending(spark, source)
        .groupBy(
            "entity_type",
            F.to_date("program_update_date").alias("stamp_day"),
            policy.retry_due().alias("due"),
        )
        .agg(F.count("*").alias("pending_rows"))
    )
