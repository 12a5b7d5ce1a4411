"""Queries that run each operator with its production settings on a directory of `<table>.parquet` inputs.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality (0 or 1), toxic (0 or 1)
benchmark    item_id, text
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.llm import warc
from unstick.llm.columns import encode_utf8, word_count
from unstick.llm.decontamination import find_contamination
from unstick.llm.mixing import Mixture, plan_mixture
from unstick.llm.neighbours import nearest_neighbours
from unstick.llm.quality import QualityModel, grade_documents, train_quality_model
from unstick.llm.sharding import assign_shards, rendezvous_shard
from unstick.llm.simhash import SimHash, near_duplicate_groups
from unstick.llm.substrings import remove_repeated_passages
from unstick.llm.tokens import count_tokens
from unstick.sources.workspace import new_scratch_dir

WINDOW_WORDS = 35
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 40
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_repeats=3)
SIMHASH = SimHash(shingle_words=3, max_distance=2)
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# Ordinal grades derived from the labels.
JUNK, TOXIC, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's total and removed word counts and remaining text's hash."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    model_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), model_path, CONTEXT_TOKENS
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size including 16 bytes of framing, and shard after adding one more."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 16).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(metadata_df, NUM_SHARDS).withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), NUM_SHARDS + 1)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    plan_df = plan_mixture(
        read_table(spark, data_dir, "documents"), MIXTURE
    ).withColumn("size", word_count("text"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), SIMHASH)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, by default in a scratch directory, and read back the record metadata."""
    archive_dir = out_dir or new_scratch_dir(spark)
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records_df = warc.read_archive(spark, archive_dir).withColumn(
        "header", warc.warc_header("record")
    )
    return records_df.select(
        warc.header_field("header", warc.PAGE_FIELD).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc.header_field("header", "WARC-Type").alias("record_type"),
        warc.header_field("header", warc.ORIGINAL_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to grades: junk < well-formed but toxic < clean. Null if undetermined."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_model_from_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in `data_dir`."""
    ratings = labels_to_ratings(read_table(spark, data_dir, "labels"))
    return train_quality_model(read_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean. `keep` is true if that is at least 0.5."""
    graded_df = grade_documents(
        read_table(spark, data_dir, "documents"),
        train_model_from_labels(spark, data_dir),
        CLEAN,
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the matches as `item:distance`."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, match -> concat_ws(':', match.item_id, match.distance)), ',') AS items",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by `QUERY_ID_MODULUS`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )
