"""Read and write standard WARC files, for import into and export from a content-addressed archive."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from unstick.llm.warc import RECORD_END

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as (head, payload) records. HTTP headers are included in the head.

    Each task holds one raw file in memory and decompresses it record by record. Malformed or truncated files fail
    the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "head binary, payload binary")


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write the `record` column to a new folder, as one WARC file per partition."""
    lines = records.selectExpr(
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING)"
    )
    lines.write.text(folder, compression=compression, lineSep=RECORD_END.decode())


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            decompressed = (
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            )
            for head, payload in _split_records(decompressed, path.as_py()):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {header[:40]!r}")
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path}: a record is cut short or has a wrong Content-Length"
            )
        http_header_end = block.find(RECORD_END) if _HTTP_CONTENT.search(header) else -1
        payload_start = http_header_end + len(RECORD_END) if http_header_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
