"""Row predicates that do not depend on the run timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unstick.functions import codes


def all_not_null(*columns: str) -> Column:
    """True if all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_pending() -> Column:
    """True if the registration is awaiting a bureau response."""
    return F.expr(f"status_processamento = '{codes.PENDING}'")


def is_unanswered() -> Column:
    """True if neither the bureau nor the tax registry returned a status."""
    return F.expr("status_higienizacao IS NULL AND status_receita_federal IS NULL")


def is_answered() -> Column:
    """True if the bureau or the tax registry returned a status."""
    return F.expr(
        "status_higienizacao IS NOT NULL OR status_receita_federal IS NOT NULL"
    )


def matches_case(case: str | None) -> Column:
    """True if the worklist row belongs to `case`. A null or empty case matches nothing."""
    return F.col("comentario") == F.lit(case or None)


def matches_key(entity_id: int | None, origin: str | None) -> Column:
    """True if the registration has the given id and origin. A null id or origin matches nothing."""
    return (F.col("entity_id") == F.lit(entity_id)) & (
        F.col("sistema_origem") == F.lit(origin)
    )


def is_valid_change() -> Column:
    """True if the change event is an upsert or delete with a customer id and a timestamp. Never null."""
    is_known_type = F.expr(f"change_type IN ('{codes.UPSERT}', '{codes.DELETE}')")
    return all_not_null("change_type", "cliente_id", "last_update_date") & is_known_type


def is_pending_change() -> Column:
    """True if the change event is an upsert with pending status. Never null."""
    return F.expr(
        f"change_type <=> '{codes.UPSERT}' AND status_processamento <=> '{codes.PENDING}'"
    )
