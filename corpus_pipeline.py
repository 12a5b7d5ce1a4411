"""Build a sharded training mix from raw documents. Each stage writes Parquet output that the next stage reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.llm.decontamination import drop_contaminated
from unstick.llm.mixing import mix_sources
from unstick.llm.quality import grade_documents
from unstick.llm.queries import (
    CLEAN,
    MIXTURE,
    NUM_SHARDS,
    SIMHASH,
    train_model_from_labels,
    read_table,
)
from unstick.llm.sharding import assign_shards
from unstick.llm.simhash import drop_near_duplicates
from unstick.sources.files import HadoopFolder
from unstick.sources.workspace import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as junk or toxic, or have no words. Keep all rows if there are no labels."""
    graded_df = grade_documents(
        _pack_rows(docs, "text"),
        train_model_from_labels(spark, sf_dir),
        min_grade=CLEAN,
    )
    return graded_df.filter("keep").select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Exact duplicates belong to the same group, and all texts with no words form a single group.
    """
    return drop_near_duplicates(docs, SIMHASH)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times with its original ID.

    A null source is treated as a separate source.
    """
    return mix_sources(_pack_rows(docs, "doc_id", "text", "source"), MIXTURE).select(
        "row.*"
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Rows with the same ID, including null, share a shard but get distinct slots."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`.

    Every stage processes untruncated texts, preserves extra columns, and returns empty output for empty input.
    Stages are checkpointed under `out_dir` (scratch space by default), with one directory per input version.
    In that directory, a `<stage>.json` marker points to the output of each completed stage. A rerun resumes after
    the last completed stage, or starts over if an input has changed.
    """
    checkpoint_dir = HadoopFolder(
        spark,
        (
            f"{out_dir}/{_input_fingerprint(spark, sf_dir)}"
            if out_dir
            else new_scratch_dir(spark)
        ),
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        committed_path = checkpoint_dir.read(f"{name}.json")
        if committed_path is None:
            attempt_path = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{checkpoint_dir.path}/{attempt_path}"
            )
            committed_path = checkpoint_dir.write_once(f"{name}.json", attempt_path)
        docs = spark.read.parquet(f"{checkpoint_dir.path}/{committed_path}")
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")]
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` and pack all columns into a `row` struct so operator output cannot overwrite them."""
    return docs.select(*input_columns, F.struct("*").alias("row"))
