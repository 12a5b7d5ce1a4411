"""A content-addressed web archive: payloads are deduplicated, and WARC records are reconstructed with a join.

An archive is a folder containing two Parquet tables:

    payloads/   digest (SHA-256 in hex), payload
    heads/      head (a record's exact bytes before its payload), digest, carries_payload

A record consists of its head, its payload if `carries_payload` is set, and two CRLFs. A revisit record references a
payload without including it.

Writing to an existing archive fails unless `append` is set. Appending adds all records, including duplicates of
existing ones, but only new payloads. Do not run appends concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unstick.llm.columns import releasing_shuffles, encode_utf8
from unstick.operators.joins import lookup
from unstick.operators.ordered import count_copies, repeat_rows
from unstick.sources.files import HadoopFolder
from unstick.sources.workspace import materialize

RECORD_END = b"\r\n\r\n"

# Values defined by WARC 1.1 (ISO 28500).
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    append: bool = False,
) -> None:
    """Archive one record for each row of (page_id, url, html).

    Among input pages with identical HTML of at least `min_revisit_bytes`, the lowest id becomes a response record and
    the rest become revisit records. Smaller pages are always responses. Null ids sort last, and only one response is
    chosen even among duplicate rows. Null HTML is stored as an empty payload, and HTML is never truncated. A null URL
    is written as `about:blank`, and CR and LF in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty archive. A naive `captured_at` is interpreted as local time.
    """
    captures = pages.select("page_id", "url", encode_utf8("html").alias("payload"))
    with releasing_shuffles(pages.sparkSession):
        _write_archive(
            _build_page_heads(captures, captured_at, min_revisit_bytes),
            captures.select("payload"),
            folder,
            append,
        )


def archive_records(records: DataFrame, folder: str, append: bool = False) -> None:
    """Archive existing records, given as binary (head, payload) columns. Nulls are treated as empty."""
    head, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "payload")
    )
    heads = records.select(
        head, F.sha2(payload, 256).alias("digest"), F.lit(True).alias("carries_payload")
    )
    with releasing_shuffles(records.sparkSession):
        _write_archive(heads, records.select(payload), folder, append)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `record` in an archive, byte for byte, with the full `payload` that it contains or references.

    Payloads are verified against their `digest` on read. A corrupt or missing payload fails the job.
    """
    heads = spark.read.schema(
        "head binary, digest string, carries_payload boolean"
    ).parquet(f"{folder}/heads")
    digest_matches = F.sha2("payload", 256) == F.col("digest")
    payloads = _read_payloads(spark, folder).withColumn(
        "payload", _payload_or_raise(digest_matches, "damaged")
    )
    payload = _payload_or_raise(F.isnotnull("payload"), "missing")
    body = F.when(F.col("carries_payload"), payload).otherwise(F.lit(b""))
    return lookup(heads, payloads, ["digest"]).select(
        F.concat("head", body, F.lit(RECORD_END)).alias("record"),
        payload.alias("payload"),
        "digest",
    )


def warc_header(record: Column | str) -> Column:
    """Extract a record's WARC header: the text before its first blank line."""
    record = F.col(record) if isinstance(record, str) else record
    return F.substring_index(record.cast("string"), RECORD_END.decode(), 1)


def header_field(header: Column | str, name: str) -> Column:
    """Extract a field value from a `warc_header`, or null if absent. Field names are case-insensitive."""
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1),
        0,
    )


def _write_archive(
    heads: DataFrame, payloads: DataFrame, folder: str, append: bool
) -> None:
    """Write payloads deduplicated by content rather than digest, check for digest collisions, then write the heads."""
    spark = payloads.sparkSession
    digest = F.sha2("payload", 256).alias("digest")
    new_payloads = payloads.distinct()
    mode = "append" if append else "error"
    if append and HadoopFolder(spark, folder).exists("payloads"):
        existing_payloads = lookup(
            _read_payloads(spark, folder),
            payloads.select(digest).distinct(),
            ["digest"],
            "semi",
        )
        new_payloads = new_payloads.join(existing_payloads, "payload", "anti")
    new_payloads.select(digest, "payload").write.parquet(
        f"{folder}/payloads", mode, compression="zstd"
    )
    collision = (
        _read_payloads(spark, folder)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise ValueError(f"different payloads share the digest {collision.digest}")
    heads.write.parquet(f"{folder}/heads", mode, compression="zstd")


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("digest string, payload binary").parquet(
        f"{folder}/payloads"
    )


def _payload_or_raise(condition: Column, reason: str) -> Column:
    error_message = F.concat(F.lit(f"the archive's payload is {reason}: "), "digest")
    return F.when(condition, F.col("payload")).otherwise(F.raise_error(error_message))


def _build_page_heads(
    captures: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    metadata = captures.selectExpr(
        "page_id",
        r"coalesce(replace(replace(url, '\r', '%0D'), '\n', '%0A'), 'about:blank') AS url",
        "sha2(payload, 256) AS digest",
        "length(payload) AS size",
    )
    pages = repeat_rows(materialize(count_copies(metadata))).selectExpr(
        "digest",
        "size",
        "struct(page_id IS NULL AS unnamed, page_id, url, copy) AS page",
    )
    originals = (
        pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    with_originals = lookup(pages, originals, ["digest"]).withColumn(
        "original", F.nullif("original", "page")
    )

    is_revisit = F.isnotnull("original")
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", date)),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_FIELD: F.col("page.page_id"),
        ORIGINAL_PAGE_FIELD: F.col("original.page_id"),
        "Content-Type": F.lit(_HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(_build_header(_WARC_VERSION, fields), http_header).cast("binary")
    return with_originals.select(
        head.alias("head"), "digest", (~is_revisit).alias("carries_payload")
    )


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_column: str, date: Column) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that task retries write the same id."""
    hex_digest = F.sha2(F.concat(F.to_json(page_column), "digest", date), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
