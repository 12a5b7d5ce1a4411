import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, row_counts, rows
from unstick.llm import queries, queries_sql
from unstick.llm.warc import archive_pages, archive_records, read_archive
from unstick.llm.warc_files import read_warc_files, write_warc_files

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 31, 12, tzinfo=UTC)

# Synthetic pages. One URL and one payload deliberately imitate WARC record framing.
HUNDRED_BYTES, TOO_SMALL = "é" * 50, "x" * 99
EDGE_CASE_PAGES = [
    (7, "http://example.com/ü", HUNDRED_BYTES),
    (5, None, HUNDRED_BYTES),
    (9, "http://example.com/\r\nWARC-Type: response\r\n\r\n", HUNDRED_BYTES),
    *((page_id, "http://example.com/small", TOO_SMALL) for page_id in (1, 2)),
    (3, "http://example.com/null", None),
    (4, "", ""),
    (
        6,
        "http://example.com/long",
        "\r\n\r\nWARC/1.1\r\nRefers-To-Page-ID: 1\r\n\0" * 100_000,
    ),
]


def parse_warc_record(record):
    header, _, remainder = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and remainder[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, remainder[:-4].partition(b"\r\n\r\n")[2]


def test_archived_pages_query_matches_reference_sql(spark, sample, stored):
    for input_dir in (sample, stored("pages", PAGES_SCHEMA, EDGE_CASE_PAGES)):
        assert_matches_sql(
            queries.archived_pages(spark, input_dir),
            queries_sql.ARCHIVED_PAGES,
            input_dir,
        )


def test_records_are_well_formed_and_payloads_are_deduplicated(
    spark, out_dir, many_partitions
):
    pages = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, None, HUNDRED_BYTES)]
    archive_pages(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, pages), "payload", "digest"
        ),
        out_dir,
        CAPTURED_AT,
    )
    assert spark.read.parquet(f"{out_dir}/payloads").count() == 4

    records = [
        (*parse_warc_record(record), payload)
        for record, payload in rows(read_archive(spark, out_dir), "record", "payload")
    ]
    records_by_id = {
        fields["WARC-Record-ID"]: (fields, body) for fields, body, _ in records
    }
    assert sorted(payload for *_, payload in records) == sorted(
        (html or "").encode() for *_, html in pages
    )
    assert len(records_by_id) == len(pages)
    assert [fields["WARC-Type"] for fields, *_ in records].count("revisit") == 4
    for fields, body, payload in records:
        assert fields["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"
        assert fields["WARC-Date"] == "2024-01-31T12:00:00Z"
        if fields["WARC-Type"] == "revisit":
            original_fields, original_body = records_by_id[fields["WARC-Refers-To"]]
            assert (body, original_fields["Page-ID"], original_body) == (
                b"",
                "5",
                payload,
            )
        else:
            assert body == payload


def record(fields, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:%d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_warc_file_round_trip_is_lossless(spark, tmp_path):
    binary_payload = bytes(range(256))
    http_content_type = b"Content-Type: application/http"
    originals = [
        record(b"WARC-Type:   warcinfo", b"software: made up\r\n\r\n"),
        record(
            http_content_type, b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + binary_payload
        ),
        *[record(b"WARC-Type: resource", binary_payload)] * 2,
        record(http_content_type, b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[2:]))
    )

    archive_records(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    restored_df = read_archive(spark, f"{tmp_path}/archive")
    assert rows(restored_df, "record") == [
        (original,) for original in sorted(originals)
    ]
    write_warc_files(restored_df, f"{tmp_path}/out")
    assert row_counts(read_warc_files(spark, f"{tmp_path}/out")) == row_counts(
        read_warc_files(spark, f"{tmp_path}/in")
    )


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"WARC-Type: resource", b"deliberately cut short")[:-9]
    )
    with pytest.raises(PySparkException, match="cut.warc: a record is cut short"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("payloads", "problem"), [([b"deliberately altered"], "damaged"), ([], "missing")]
)
def test_read_raises_on_corrupt_or_missing_payload(spark, tmp_path, payloads, problem):
    archive_pages(
        table(spark, PAGES_SCHEMA, [(1, "", "page")]), f"{tmp_path}/good", CAPTURED_AT
    )
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    digests = pa.array([sha256(b"page").hexdigest()] * len(payloads), pa.string())
    pq.write_table(
        pa.table({"digest": digests, "payload": pa.array(payloads, pa.binary())}),
        tmp_path / "bad/payloads",
    )
    with pytest.raises(PySparkException, match=problem):
        read_archive(spark, f"{tmp_path}/bad").select("record").collect()


def test_empty_input_returns_no_rows(spark, stored):
    assert rows(queries.archived_pages(spark, stored("pages", PAGES_SCHEMA, []))) == []


def test_append_adds_all_records_but_only_new_payloads(spark, out_dir):
    for day, contents in enumerate([["same", "old", None], ["same", "new", ""], []], 1):
        pages = [(page_id, "url", html) for page_id, html in enumerate(contents)]
        archive_pages(
            table(spark, PAGES_SCHEMA, pages),
            out_dir,
            datetime(2024, 1, day, tzinfo=UTC),
            append=True,
        )
    payloads_df = read_archive(spark, out_dir).selectExpr("string(payload)")
    assert row_counts(payloads_df) == {("same",): 2, ("",): 2, ("old",): 1, ("new",): 1}
    assert spark.read.parquet(f"{out_dir}/payloads").count() == 4
    with pytest.raises(PySparkException, match="already exists"):
        archive_pages(
            table(spark, PAGES_SCHEMA, []), out_dir, datetime(2024, 1, 4, tzinfo=UTC)
        )
