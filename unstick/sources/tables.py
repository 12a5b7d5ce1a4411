"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

import copy
import os
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.functions.policy import RetryPolicy
from unstick.functions.predicates import matches_case, is_pending
from unstick.functions.text import try_parse_number, invalid_number_text
from unstick.functions.times import day
from unstick.sources.files import HadoopFolder
from unstick.sources.schemas import (
    INPUT_TABLES,
    STAGED_TABLES,
    TRACKING,
    WORKLIST,
    StagedTable,
    Table,
)
from unstick.sources.workspace import run_concurrently

# The worklist is a scratch table, and some deployments store its numeric columns as strings.
_STRING_ENCODABLE_COLUMNS = {"valor1", "valor40"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


class Tables:
    """A job's input tables, read from `<folder>/<table name>.parquet` or passed as DataFrames by table name.

    Pass DataFrames to read from a catalog, over JDBC or in another format. Spark reads columns missing from a file
    as null, which would make every request look unanswered, so each table's schema is validated on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        **frames: DataFrame,
    ):
        self.spark = spark
        self._folder = None if folder is None else os.fspath(folder).rstrip("/")
        self._frames = _validate_frames(frames)
        self._file_schemas: dict[str, str] = {}

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. by the snapshots that a sweep wrote."""
        tables_copy = copy.copy(self)
        tables_copy._frames = {**self._frames, **_validate_frames(frames)}
        return tables_copy

    def check(self, *tables: Table) -> None:
        """Validate the tables' schemas up front, so a mismatch fails fast with `SchemaError`."""
        run_concurrently(self.spark, [partial(self.raw, table) for table in tables])

    def raw(self, table: Table) -> DataFrame:
        """Return the table as passed in or stored on disk, without casting string-encoded numbers."""
        if table.name in self._frames:
            return self._frames[table.name]
        if table.name not in self._file_schemas:
            self._file_schemas[table.name] = self._check_files(table)
        return self.spark.read.schema(self._file_schemas[table.name]).parquet(
            self.path(table)
        )

    def stored(self, table: Table) -> DataFrame:
        """Return the table cast to its declared schema, preserving empty strings."""
        return cast_to_schema(table, self.raw(table))

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table, converting empty strings to null.

        `where` is applied before the conversion. Predicates on string columns are pushed down only if passed here.
        """
        df = self.stored(table)
        return table.empty_as_null(df if where is None else df.filter(where))

    def listed(self, case: str | None) -> DataFrame:
        """Return the worklist rows for a support case."""
        return self.read(WORKLIST, matches_case(case))

    def listings(self, where: Column | None = None) -> DataFrame:
        """Return the worklist's keys and cases, reporting unparseable IDs in `unreadable_id` instead of raising."""
        df = self.raw(WORKLIST) if where is None else self.raw(WORKLIST).filter(where)
        is_string_id = "valor1" in _get_numeric_string_columns(df)
        return df.select(
            (
                try_parse_number("valor1", "bigint")
                if is_string_id
                else F.col("valor1")
            ).alias("valor1"),
            *(
                F.expr(f"nullif({name}, '') AS {name}")
                for name in ("sistema_pedido", "comentario")
            ),
            (
                invalid_number_text("valor1", "bigint")
                if is_string_id
                else F.lit(None).cast("string")
            ).alias("unreadable_id"),
        )

    def lookback(self, policy: RetryPolicy) -> DataFrame:
        """Return the requests in the lookback window, using partition pruning on `request_day` if available.

        A lower date bound cannot change a maximum that satisfies it, so this can precede selecting the latest request.
        """
        history_df = self._frames.get(TRACKING.name)
        if history_df is not None and "request_day" in history_df.columns:
            pruned_df = history_df.filter(
                F.col("request_day") >= day(policy.lookback_start)
            )
            return TRACKING.empty_as_null(TRACKING.conform(pruned_df))
        return self.read(TRACKING, policy.in_lookback("request_date"))

    def registrations(
        self, *staged_tables: StagedTable, where: Column | None = None
    ) -> DataFrame:
        """Union the given staging tables (both by default), identifying rows by `entity_type` and `entity_id`."""
        return reduce(
            DataFrame.unionByName,
            (
                self.read(table, where)
                .withColumnRenamed(table.id_column, "entity_id")
                .withColumn("entity_type", F.lit(table.entity_type))
                for table in staged_tables or STAGED_TABLES
            ),
        )

    def pending(self, *staged_tables: StagedTable) -> DataFrame:
        """Return the registrations awaiting a bureau answer."""
        return self.registrations(*staged_tables, where=is_pending())

    def path(self, table: Table) -> str | None:
        """Return the table's Parquet path, or None if it was passed as a DataFrame."""
        if table.name in self._frames:
            return None
        if self._folder is None:
            raise ValueError(
                f"this job reads {table.name}, but got neither a folder nor a DataFrame for it"
            )
        return f"{self._folder}/{table.name}.parquet"

    def version(self, table: Table) -> object:
        """Return a version token that changes with the table's files. DataFrame inputs are assumed to be static."""
        path = self.path(table)
        return path and HadoopFolder(self.spark, path).version()

    def _check_files(self, table: Table) -> str:
        try:
            return _check_schema(table, self.spark.read.parquet(self.path(table)))
        except AnalysisException as error:
            # Treat a directory with no data files yet as an empty table.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return table.ddl


Source = str | os.PathLike | Tables


def open_tables(
    spark: SparkSession, source: Source, check: Sequence[Table] = ()
) -> Tables:
    """Open a job's inputs from a directory or a `Tables` instance, eagerly validating the tables in `check`."""
    tables = source if isinstance(source, Tables) else Tables(spark, source)
    tables.check(*check)
    return tables


def cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast `df` to the declared schema. An unparseable number raises only if its row and column are evaluated."""
    for name in _get_numeric_string_columns(df) if table is WORKLIST else ():
        dtype = table.columns[name]
        invalid_value = invalid_number_text(name, dtype)
        parse_error = F.raise_error(
            F.concat(F.lit(f"{table.name}.{name} is not a number: "), invalid_value)
        )
        df = df.withColumn(
            name,
            F.when(invalid_value.isNull(), try_parse_number(name, dtype)).otherwise(
                parse_error
            ),
        )
    return table.conform(df)


def create_single_row_df(
    spark: SparkSession, **values: str | float | None
) -> DataFrame:
    """Create a single-row DataFrame of literals. Unlike `createDataFrame`, this does not start a Python worker."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)


def _get_numeric_string_columns(df: DataFrame) -> list[str]:
    return [
        name.lower()
        for name, dtype in df.dtypes
        if dtype == "string" and name.lower() in _STRING_ENCODABLE_COLUMNS
    ]


def _validate_frames(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tables_by_name = {table.name: table for table in INPUT_TABLES}
    for name, df in frames.items():
        if name not in tables_by_name:
            raise ValueError(
                f"unknown table {name}; the inputs are {', '.join(tables_by_name)}"
            )
        _check_schema(tables_by_name[name], df)
    return frames


def _check_schema(table: Table, df: DataFrame) -> str:
    """Validate the schema of `df` and return a DDL string of the declared columns with their actual types."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in table.columns.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif actual_types[name] != dtype and not (
            actual_types[name] == "string" and name in _STRING_ENCODABLE_COLUMNS
        ):
            errors.append(f"column {name} is {actual_types[name]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    return ", ".join(f"{name} {actual_types[name]}" for name in table.columns)
