"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_fact__key",
    "_fields",
    "_spans",
    "_row",
    "row",
    "cell",
    "offset",
    "size",
    "a.b",
    "c `d",
)


def table(spark, schema, records):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )
    )


def documents(spark, texts):
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(df):
    arrow_table = df.toArrow()
    assert len(set(map(str.lower, arrow_table.column_names))) == arrow_table.num_columns
    assert all(
        set(arrow_table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def generate_text(seed, num_words):
    """Return `num_words` random words of two to four syllables, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
