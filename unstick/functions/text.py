"""String helpers for null-safe concatenation, number parsing, and tax number validation and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_as_text(*columns: Column | str) -> Column:
    """Concatenate columns of any type as strings, treating nulls as empty."""
    return F.concat_ws("", *columns)


def is_full_match(column: Column | str, pattern: str) -> Column:
    """True if the entire string matches `pattern`. Avoids `$`, which also matches before a trailing newline."""
    return F.rlike(column, F.lit(rf"\A(?:{pattern})\z"))


def is_well_formed(column: str) -> Column:
    """True if the tax number is exactly 11 (CPF) or 14 (CNPJ) ASCII digits."""
    return is_full_match(column, "[0-9]{11}|[0-9]{14}")


def is_placeholder(column: str) -> Column:
    """True if the tax number is a single repeated digit, which staff enter when the real one is unknown."""
    return is_full_match(column, r"([0-9])\1*+")


def normalize_tax_number(column: str) -> Column:
    """Return the canonical tax number: its ASCII digits without leading zeros, or null if none remain."""
    return F.expr(
        f"nullif(trim(LEADING '0' FROM regexp_replace({column}, '[^0-9]+', '')), '')"
    )


def try_parse_number(column: str, dtype: str) -> Column:
    """Trim a string column and parse it as `bigint` or decimal. Return null if it is invalid or out of range."""
    pattern = "[0-9]+" if dtype == "bigint" else r"[0-9]+\.?[0-9]*|\.[0-9]+"
    return F.when(
        is_full_match(F.trim(column), f"-?(?>{pattern})"),
        F.trim(column).try_cast(dtype),
    )


def invalid_number_text(column: str, dtype: str) -> Column:
    """Return the original string if it is non-blank and `try_parse_number` rejects it, otherwise null."""
    return F.when(
        (F.trim(column) != "") & try_parse_number(column, dtype).isNull(), F.col(column)
    )
