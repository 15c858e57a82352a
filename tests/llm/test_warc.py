import gzip
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col

from learnlake.llm.warc.archive import archive_pages, read_pages, read_redirects
from learnlake.llm.warc.records import encode_record, read_records
from learnlake.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import make_corpus, generate_prose
from tests.support.frames import get_physical_plan, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def make_external_record(record_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record that mimics the output of a third-party tool."""
    fields = f"warc-type: {record_type}\r\nWARC-Target-URI: http://example.com/\r\nX-Note: two\r\n  lines\r\n"
    content_type = "text/plain" if record_type == "resource" else "application/http"
    header = f"WARC/1.0\r\n{fields}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


EXTERNAL_RECORDS = [
    make_external_record("request", b"GET / HTTP/1.1\r\nHost: example.com\r\n\r\n"),
    make_external_record(
        "response",
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n",
    ),
    make_external_record("response", b"HTTP/1.1 301 Moved\r\nLocation: /new\r\n\r\n"),
    make_external_record("resource", make_external_record("response", b"nested")),
]


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, either_join
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00𝔘"
    expected = [
        *(
            (page_id, f"http://a/{page_id}", "revisit", 200, large_html)
            for page_id in [None, *range(100, 200)]
        ),
        *[(200, None, "response", None, large_html)] * 2,
        (1, "http://a/", "response", None, small_html),
        (2, "http://a/", "response", None, small_html),
        (3, "", "response", None, warc_like_html),
        (4, "http://a/ü", "response", None, generate_prose(4, 200_000)),
    ]
    pages = [
        *((page_id, url, html) for page_id, url, _, _, html in expected),
        (5, "http://a/\r\nWARC-Type: x", None),
    ]
    archive_pages(make_corpus(spark, pages, PAGES_SCHEMA), str(tmp_path), CAPTURE_TIME)
    actual = collect_sorted_tuples(
        read_pages(spark, str(tmp_path), html=col("payload").cast("string"))
    )
    assert Counter(actual) == Counter(
        [*expected, (5, "http://a/%0D%0AWARC-Type: x", "response", None, "")]
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 2
    assert archive_bytes.count(b"WARC-Date: 2025-03-01T00:00:00Z\r\n") == len(pages)


def test_empty_archive_round_trips(spark, tmp_path):
    archive_pages(
        make_corpus(spark, [], PAGES_SCHEMA), str(tmp_path / "new folder"), CAPTURE_TIME
    )
    assert read_pages(spark, str(tmp_path / "new folder")).isEmpty()


def test_reads_plain_and_gzipped_third_party_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "_plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "http_status", "payload", col("fields")["x-note"]
    )
    expected = [
        ("request", None, b""),
        ("response", 200, b"abc"),
        ("response", 301, b""),
    ]
    expected += [("resource", None, make_external_record("response", b"nested"))]
    assert Counter(collect_sorted_tuples(records_df)) == Counter(
        (*row, "two lines") for row in expected * 3
    )
    assert collect_sorted_tuples(
        read_redirects(spark, str(tmp_path / "whole.warc.gz"))
    ) == [("http://example.com/", "/new")]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    uris = ["http://a/x", "https://b/y", "é", None]
    rows = [
        (record_type, uri)
        for record_type in ("response", "revisit", "request", None)
        for uri in uris
    ]
    records_df = create_literal_df(spark, rows, "record_type string, target_uri string")
    write_warc(records_df, str(tmp_path), compression_level=0)
    for condition in [
        "record_type IN ('response', 'revisit') AND target_uri LIKE 'https%'",
        "record_type <> 'response' AND NOT target_uri LIKE '%/x'",
        "NOT record_type <=> 'request' AND target_uri IS NULL",
        "target_uri > 'http://b' AND record_type LIKE '%s%'",
    ]:
        filtered_df = read_warc(spark, str(tmp_path), records_df.columns, condition)
        assert "Filter (" not in get_physical_plan(filtered_df)
        assert (
            collect_sorted_tuples(filtered_df)
            == collect_sorted_tuples(records_df.filter(condition))
            != []
        )


def test_downstream_filter_does_not_leak_into_source_dataframe(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter("record_type = 'request'").count() == 1
    assert records_df.count() == len(EXTERNAL_RECORDS)


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the middle of the first payload so that decompressing it fails.
    corrupt_record = bytearray(
        encode_record(
            [("WARC-Type", "resource")], generate_prose(1, 20_000).encode(), level=6
        )
    )
    corrupt_record[20_000:20_100] = b"\xff" * 100
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupt_record + encode_record([("WARC-Type", "metadata")], b"fine", level=6)
    )
    assert collect_sorted_tuples(read_warc(spark, str(tmp_path), ["record_type"])) == [
        ("metadata",),
        ("resource",),
    ]
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), where="record_type = 'metadata'"), "payload"
    ) == [(b"fine",)]
    with pytest.raises(Exception, match="crawl.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_file_raises_error(level):
    encoded = encode_record([("WARC-Type", "resource")], b"some payload", level)
    for length in range(1, len(encoded) - 2):
        with pytest.raises((ValueError, EOFError, OSError)):
            [
                record.read_payload(None)
                for record in read_records(
                    io.BufferedReader(io.BytesIO(encoded[:length]))
                )
            ]


def test_files_roll_over_pack_into_partitions_and_appear_only_after_commit(tmp_path):
    batch = pa.RecordBatch.from_pylist(
        [{"record_id": f"{i:02d}", "payload": bytes(100)} for i in range(24)]
    )
    writer = WarcWriter(str(tmp_path), compression_level=0, file_bytes=300)
    reader = WarcReader(str(tmp_path), batch.schema, min_partitions=4)
    writer.write(iter([batch]))
    retry_commit_message = writer.write(iter([batch]))
    assert [partition.value for partition in reader.partitions()] == [[]]
    writer.commit([retry_commit_message])
    assert [len(partition.value) for partition in reader.partitions()] == [3, 3, 3, 3]
    assert len(list(tmp_path.iterdir())) == 12
    payload_filter = api.IsNotNull(("payload",))
    assert list(
        reader.pushFilters([api.LessThan(("record_id",), "10"), payload_filter])
    ) == [payload_filter]
    assert (
        sum(
            len(result_batch)
            for partition in reader.partitions()
            for result_batch in reader.read(partition)
        )
        == 10
    )
