"""Read and validate the sweep cap, stored in the single worklist row with a non-null `valor40`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.branches import Branch


def get_cap_setting(worklist: DataFrame) -> DataFrame:
    """Return exactly one row with `cap_rows`, `cap`, `max_sends` and `error_code`.

    A sweep sends while its count is below the cap, so a fractional cap is rounded up. A missing setting is an
    error, as are multiple settings, even if they are equal.
    """
    return (
        worklist.filter("valor40 IS NOT NULL")
        .selectExpr(
            "count(*) AS cap_rows", "if(count(*) = 1, max(valor40), NULL) AS cap"
        )
        .selectExpr(
            "cap_rows",
            "cap",
            "CAST(greatest(ceil(cap), 0) AS DECIMAL(38, 0)) AS max_sends",
            f"CASE WHEN cap_rows = 0 THEN '{codes.ERROR_CAP_MISSING}'"
            f" WHEN cap_rows > 1 THEN '{codes.ERROR_CAP_DUPLICATED}' END AS error_code",
        )
    )


def build_cap_rejects(setting: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Return one reject row per sweep if the cap setting is invalid, otherwise no rows."""
    return setting.filter("error_code IS NOT NULL").select(
        F.lit(None).cast("bigint").alias("command_id"),
        F.explode(F.lit([branch.sweep_job for branch in branches])).alias("job"),
        "error_code",
        F.format_string("%d worklist rows hold a sweep cap, not one", "cap_rows").alias(
            "detail"
        ),
    )
