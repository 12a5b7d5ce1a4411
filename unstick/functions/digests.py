"""Checksums for detecting changes in a set of rows."""

from __future__ import annotations

from collections.abc import Iterable


def checksum_sql(columns: Iterable[str]) -> str:
    """Build an order-independent SQL checksum aggregate that covers every value, including duplicate rows."""
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28)))"
