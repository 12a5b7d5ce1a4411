"""Schema-agnostic column expressions and join helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.operators.joins import lookup

# Words are delimited by ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_hash(text: Column | str) -> Column:
    """Return a 128-bit content hash. Unlike an id, it is never null and is effectively unique per distinct text."""
    return F.unhex(F.substring(F.sha2(encode_utf8(text), 256), 1, 32))


def row_hash(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns. Identical rows have the same hash."""
    inputs = []
    for name, dtype in df.dtypes:
        value = F.col(f"`{name.replace('`', '``')}`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), *inputs)), 16, "0")
                for seed in (0, 1)
            )
        )
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Sample `limit` rows by `sample_hash`, or return all rows if there are fewer. Evaluates `df` twice."""
    # Pre-filter to an oversample, so the exact limit merges few rows regardless of the partition count.
    oversampled_df = df.filter(
        F.pmod(sample_hash, F.lit(max(df.count(), 1))) < 2 * limit + 100
    )
    return oversampled_df.orderBy(sample_hash).limit(limit)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in `df`."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def left_join_skewed(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join on `join_key` = `lookup_df.key`, adding the non-key lookup columns (null for unmatched rows).

    The join is null-safe, and skewed keys in `df` are split across tasks.
    """
    key_name = unique_column_name(df, "key")
    keyed_df = df.withColumn(key_name, join_key).drop(
        *(column for column in lookup_df.columns if column != "key")
    )
    return lookup(
        keyed_df,
        lookup_df.withColumnRenamed("key", key_name),
        [key_name],
        nulls_match=True,
    ).drop(key_name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
