"""Ingestion jobs: worklist uploads, the customer change feed, recovery cases and input validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick import defaults
from unstick.functions import codes
from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import all_not_null, is_valid_change
from unstick.functions.text import is_well_formed, is_full_match
from unstick.operators.feed import apply_feed
from unstick.operators.joins import lookup
from unstick.operators.ordered import count_copies
from unstick.sources.runs import Outputs, RunStore
from unstick.sources.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEED,
    RECOVERY_ROWS,
    STAGED_TABLES,
    TRACKING,
    UPLOADED_WORKLIST,
    UPLOADS,
    WORKLIST,
    Table,
)
from unstick.sources.tables import Source, open_tables
from unstick.sources.updates import with_published_updates

PARSED_LINES = Table(
    "parsed_upload_lines", {**UPLOADS.columns, "outcome": "string", **WORKLIST.columns}
)
QUARANTINED_LINES = Table(
    "quarantined_upload_lines", {**UPLOADS.columns, "reason": "string"}
)
QUARANTINED_CHANGES = Table("quarantined_changes", {**FEED.columns, "reason": "string"})
VALIDATION_REPORT = Table(
    "validation_report",
    {
        "table_name": "string",
        "check_name": "string",
        "failing_rows": "bigint",
        "total_rows": "bigint",
    },
)

# Patterns for validating upload lines. The digit limits ensure that each value fits its column type.
_BLANK_OR_HEADER = f"[ ;]*|(?i:{';'.join(WORKLIST.columns)})"
_ID_FIELD = " *+[0-9]{0,18} *"
_CAP_FIELD = r" *+(-?[0-9]{1,28}(\.[0-9]{1,10})?)? *"


def parse_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Add a parse `outcome` to each line, plus the four worklist values when the outcome is "loaded"."""
    entity_id, origin, case, cap = (F.get("fields", index) for index in range(4))
    outcome = (
        F.when(
            F.isnull("line_text") | is_full_match("line_text", _BLANK_OR_HEADER),
            "skipped",
        )
        .when(F.size("fields") != 4, "bad_fields")
        .when(~is_full_match(entity_id, _ID_FIELD), "bad_id")
        .when(~is_full_match(cap, _CAP_FIELD), "bad_cap")
        .otherwise("loaded")
    )
    is_loaded = F.col("outcome") == "loaded"
    raw_values = (F.trim(entity_id), origin, case, F.trim(cap))
    parsed_columns = {
        name: F.when(is_loaded & (raw_value != ""), raw_value.try_cast(data_type))
        for (name, data_type), raw_value in zip(
            WORKLIST.columns.items(), raw_values, strict=True
        )
    }
    lines_df = uploads_df.withColumn("fields", F.split("line_text", ";")).withColumn(
        "outcome", outcome
    )
    return lines_df.withColumns(parsed_columns).drop("fields")


def load_worklist_uploads(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Parse uploaded lines into worklist rows, and quarantine malformed lines.

    Lines processed by an earlier run in `out_dir` are skipped. Loaded rows appear in the worklist read through
    `with_published_updates`. Returns every line processed so far.
    """
    uploads_df = open_tables(spark, source, check=[UPLOADS]).stored(UPLOADS)
    store = RunStore(spark, out_dir)
    new_lines_df = uploads_df.join(store.read(PARSED_LINES), "line_id", "anti")
    run = store.run(run_id).write({PARSED_LINES: parse_upload_lines(new_lines_df)})
    parsed_df = run.read(PARSED_LINES).withColumnRenamed("outcome", "reason")
    outputs = {
        UPLOADED_WORKLIST: parsed_df.filter("reason = 'loaded'"),
        QUARANTINED_LINES: parsed_df.filter("reason NOT IN ('loaded', 'skipped')"),
    }
    run.write(outputs).publish()
    return store.read(PARSED_LINES).select("line_id", "outcome", *WORKLIST.columns)


def upsert_customer_feed(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish a customer snapshot with the change feed applied, and quarantine the invalid changes.

    Valid changes are also stored, so that `with_published_updates` can apply them to later inputs.
    """
    tables = open_tables(spark, source, check=[CUSTOMERS, FEED])
    store = RunStore(spark, out_dir)
    feed_df = tables.read(FEED)

    def get_new_changes(table: Table, changes_df: DataFrame) -> DataFrame:
        return lookup(
            changes_df, store.read(table).select("change_id"), ["change_id"], "anti"
        ).distinct()

    def build_outputs() -> Outputs:
        reason = F.expr(
            "CASE WHEN cliente_id IS NULL THEN 'no_id' WHEN last_update_date IS NULL THEN 'no_date'"
            " ELSE 'unknown_change_type' END"
        )
        invalid_df = feed_df.filter(~is_valid_change()).withColumn("reason", reason)
        return {
            CUSTOMERS: apply_feed(tables.read(CUSTOMERS), feed_df),
            CUSTOMER_CHANGES: get_new_changes(
                CUSTOMER_CHANGES, feed_df.filter(is_valid_change())
            ),
            QUARANTINED_CHANGES: get_new_changes(QUARANTINED_CHANGES, invalid_df),
        }

    return store.run(run_id).save("upsert", build_outputs).publish().read(CUSTOMERS)


def build_recovery_case(
    spark: SparkSession,
    source: Source,
    *,
    case: str = defaults.RECOVERY_CASE,
    policy: RetryPolicy = defaults.POLICY,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Add to `case` the pending keys that sweeps will no longer retry and that are not yet in any case.

    A key is no longer retried when each of its rows is outside the lookback window or has missed a retry. Existing
    cases include those published in `out_dir`. Publishes the worklist with the new rows, and returns those rows.
    """
    if not case:
        raise ValueError("a recovery case needs a name")
    tables = open_tables(spark, source, check=[WORKLIST, *STAGED_TABLES])
    store = RunStore(spark, out_dir)
    worklist_df = with_published_updates(tables, store).read(WORKLIST)
    join_keys = ["valor1", "sistema_pedido"]
    is_retryable = policy.in_lookback("last_update_date") & (
        F.isnull("program_update_date") | ~policy.retry_missed()
    )
    expired_keys_df = (
        tables.pending()
        .filter(all_not_null("entity_id") & policy.covers("sistema_origem"))
        .groupBy(
            F.col("entity_id").alias("valor1"),
            F.col("sistema_origem").alias("sistema_pedido"),
        )
        .agg(F.count_if(is_retryable).alias("rows_in_reach"))
        .filter("rows_in_reach = 0")
    )
    existing_keys_df = (
        worklist_df.filter(all_not_null("comentario")).select(*join_keys).distinct()
    )
    new_keys_df = lookup(
        expired_keys_df, existing_keys_df, join_keys, "anti"
    ).withColumn("comentario", F.lit(case))
    run = store.run(run_id).write({RECOVERY_ROWS: new_keys_df})
    recovery_df = run.read(RECOVERY_ROWS)
    run.write({WORKLIST: worklist_df.union(recovery_df)}).publish()
    return recovery_df


def validate_inputs(
    spark: SparkSession,
    source: Source,
    *,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish a data quality report for the tracking and staged tables.

    The report counts, per table and check, the rows that the jobs would drop, miss or send twice.
    Raises `SchemaError` if a column is missing or has the wrong type.
    """
    tables = open_tables(spark, source, check=[TRACKING, *STAGED_TABLES])
    is_valid_request_type = F.col("third_party_type").isin(*codes.TAX_ID_TYPE_CODES)
    is_valid_staged_type = F.col("tipo_inscr").isin(*codes.TAX_ID_TYPE_CODES.values())
    reports = [
        _count_failed_checks(
            TRACKING,
            tables.read(TRACKING),
            "third_party_number",
            is_valid_request_type,
            "request_date",
        ),
        *(
            _count_failed_checks(
                table,
                tables.read(table),
                "cnpj",
                is_valid_staged_type,
                "last_update_date",
            )
            for table in STAGED_TABLES
        ),
    ]
    run = RunStore(spark, out_dir).publish(
        run_id, {VALIDATION_REPORT: reduce(DataFrame.union, reports)}
    )
    return run.read(VALIDATION_REPORT)


def _count_failed_checks(
    table: Table, df: DataFrame, number: str, is_valid_type: Column, date: str
) -> DataFrame:
    """Count the failing rows per check in one scan. Rows are deduplicated, then weighted by occurrence count."""
    row_count = F.col("copies")
    failure_counts = {
        "null_id": F.when(F.isnull(df.columns[0]), row_count),
        "null_number": F.when(F.isnull(number), row_count),
        "bad_number": F.when(~is_well_formed(number), row_count),
        "bad_type": F.when(is_valid_type, 0).otherwise(row_count),
        "null_date": F.when(F.isnull(date), row_count),
        "repeated_row": row_count - 1,
    }
    metrics = {"total_rows": row_count, **failure_counts}
    return (
        count_copies(df)
        .agg(
            *(F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
        )
        .unpivot("total_rows", list(failure_counts), "check_name", "failing_rows")
        .withColumn("table_name", F.lit(table.name))
    )
