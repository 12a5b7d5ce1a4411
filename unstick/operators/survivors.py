"""Survivorship rules: select the canonical id for a tax number with duplicate registrations.

All functions expect registrations with the schema of `Tables.registrations`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions.predicates import all_not_null, is_pending
from unstick.operators.joins import lookup

CUSTOMER_DEDUP_KEYS = ("status_processamento", "sistema_origem", "cnpj")


def get_customer_survivor_ids(customers: DataFrame) -> DataFrame:
    """Return the highest id with an update date per status, origin and tax number, as `survivor_id`.

    Type, recency and retry timestamp are ignored, so a survivor that is not due for retry still supersedes
    lower ids that are. Apply those filters only after this step.
    """
    return (
        customers.filter(
            all_not_null(*CUSTOMER_DEDUP_KEYS, "entity_id", "last_update_date")
        )
        .groupBy(*CUSTOMER_DEDUP_KEYS)
        .agg(F.max("entity_id").alias("survivor_id"))
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep every row that has its group's survivor id, even if its own update date is null."""
    survivors = get_customer_survivor_ids(customers).withColumnRenamed(
        "survivor_id", "entity_id"
    )
    return lookup(customers, survivors, [*CUSTOMER_DEDUP_KEYS, "entity_id"], "semi")


def with_establishment_survivor_flags(
    establishments: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Flag rows that have the highest id for their tax number, dropping rows with a null id or tax number.

    `is_highest` compares against all rows of the tax number and `is_highest_pending` against its pending rows,
    regardless of origin, type or dates. Pass the full table as `establishments` and the rows to return as `subset`.
    """
    has_keys = all_not_null("entity_id", "cnpj")
    df = (establishments if subset is None else subset).filter(has_keys)
    max_ids = (
        establishments.filter(has_keys)
        .groupBy("cnpj")
        .agg(
            F.max("entity_id").alias("highest"),
            F.max(F.when(is_pending(), F.col("entity_id"))).alias("highest_pending"),
        )
    )
    return lookup(df, max_ids, ["cnpj"]).selectExpr(
        *df.columns,
        "entity_id <=> highest AS is_highest",
        "entity_id <=> highest_pending AS is_highest_pending",
    )
