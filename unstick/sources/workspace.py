"""Utilities for scratch storage that survives executor loss and for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from unstick.sources.files import HadoopFolder

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This library's part of the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="unstick-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/unstick"


def new_output_dir(spark: SparkSession) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return f"{get_shared_dir(spark)}/output/{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that exists for the lifetime of the Spark application."""
    return HadoopFolder(
        spark, f"{get_shared_dir(spark)}/scratch"
    ).new_temporary_subfolder()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to temporary Parquet files and reading it back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it also allows
    downstream column pruning and gives the planner accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{new_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
