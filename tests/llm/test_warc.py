"""Tests for writing and reading WARC archives. All pages and records are synthetic."""

import gzip
from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as sources

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import run_duckdb, create_df, generate_text
from touchline.llm import queries
from touchline.llm.warc_archive import REVISIT_PROFILE, archive_pages, write_warc
from touchline.llm.warc_records import format_record, compress_record
from touchline.llm.warc_source import WarcSource, read_warc
from touchline.sources.tables import table_path

PAGES_SCHEMA = "page_id long, url string, html string"

RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    format_record(
        [
            ("WARC-Type", "response"),
            ("WARC-Target-URI", "http://a.test/"),
            ("Content-Type", "application/http"),
        ],
        b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\nbody\r\n\r\nWARC/1.1\r\n"
        + generate_text(9000, 0).encode(),
    ),
    format_record(
        [("WARC-Type", "request"), ("WARC-Target-URI", "http://b.test/")], b""
    ),
]


def assert_round_trip(spark, data_dir):
    pages = pq.read_table(table_path(data_dir, "pages"))
    expected = run_duckdb(queries.ARCHIVED_PAGES_SQL, pages=pages)
    assert_rows(queries.archived_pages(spark, data_dir), collect_rows(expected))


def test_sample_data_matches_reference_sql(spark, sample_data):
    assert_round_trip(spark, sample_data)


def test_edge_case_pages_and_skewed_payloads_match_reference_sql(
    splitting_spark, tmp_path
):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    bodies = [None, "", "x" * 99, "é" * 50, warc_like_body, generate_text(200_000, 0)]
    urls = [None, "", "http://a.test/é x\r\nWARC-Type: revisit"]
    rows = [
        (50 - n, urls[n % 3], body)
        for n, body in enumerate(bodies * 2 + ["hot " * 30] * 60)
    ]
    create_df(splitting_spark, rows, PAGES_SCHEMA).write.parquet(
        table_path(tmp_path, "pages")
    )
    assert_round_trip(splitting_spark, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(table_path(tmp_path, "pages"))
    assert_round_trip(spark, str(tmp_path))


def test_archives_use_standard_gzip_and_revisit_records(spark, tmp_path):
    rows = [
        (page_id, f"http://a.test/{page_id}", "<p>" * 40)
        for page_id in (1, 1, 2, 2, None)
    ]
    archive_pages(
        create_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    ).decode()
    assert (
        text.count("WARC/1.1\r\n")
        == text.count("WARC-Date: 2025-01-02T00:00:00Z\r\n")
        == 5
    )
    assert text.count("<p>" * 40) == 3
    records = read_warc(spark, str(tmp_path)).collect()
    original_id = next(
        row.record_id for row in records if row.headers.get("page-id") == "1"
    )
    revisits = [
        (row.refers_to, row.headers["warc-profile"], row.payload)
        for row in records
        if row.refers_to
    ]
    assert revisits == [(original_id, REVISIT_PROFILE, b"")] * 2


def test_reads_third_party_plain_and_gzipped_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "_attempt.warc").write_bytes(b"left by a lost task")
    columns = ["record_type", "note", "http_head", "payload"]
    records_df = read_warc(spark, str(tmp_path), columns, {"note": "X-Note"})
    body = b"body\r\n\r\nWARC/1.1\r\n" + generate_text(9000, 0).encode()
    expected = [("warcinfo", "one two", None, b"info"), ("request", None, None, b"")]
    assert_rows(
        records_df,
        [*expected, ("response", None, "HTTP/1.1 200 OK\r\nServer: s", body)] * 3,
    )
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 9


def test_filter_pushdown_matches_spark_and_does_not_leak_across_queries(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    read_records = partial(
        read_warc, spark, str(tmp_path), ["record_type", "target_uri", "content_length"]
    )
    records_df = read_records()
    reference_df = spark.createDataFrame(records_df.toArrow())
    for condition in [
        "record_type IN ('request', 'response') AND content_length > 0",
        "NOT target_uri LIKE 'http://a%'",
        "NOT target_uri <=> 'http://b.test/'",
        "target_uri IS NULL OR content_length = 0",
        "record_type = 'request'",
    ]:
        assert_rows(
            read_records(where=condition), collect_rows(reference_df.filter(condition))
        )
        assert_rows(
            records_df.filter(condition), collect_rows(reference_df.filter(condition))
        )
    assert_rows(records_df.select("*"), collect_rows(reference_df))
    union_df = records_df.filter("content_length = 4").union(
        records_df.filter("content_length != 4")
    )
    assert_rows(union_df, collect_rows(reference_df))


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    members = [bytearray(compress_record(record, 6)) for record in RECORDS]
    # Deliberately corrupt the end of the response payload.
    members[1][-200:] = bytes(200)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    filtered_df = read_warc(spark, str(tmp_path), where="record_type != 'response'")
    assert_rows(filtered_df.select("payload"), [(b"info",), (b"",)])
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 3
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: compress_record(record, 1)]
)
def test_detects_truncated_file_without_reading_payloads(spark, tmp_path, pack):
    (tmp_path / "a.warc").write_bytes(pack(RECORDS[1])[:-500])
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path), ["record_type"]).collect()


def test_files_roll_over_and_are_balanced_across_partitions(spark, tmp_path):
    rows = [([("WARC-Type", "resource")], b"x")] * 12
    write_warc(
        create_df(spark, rows, "headers map<string, string>, block binary"),
        str(tmp_path),
        file_bytes=1,
    )
    schema = read_warc(spark, str(tmp_path)).schema
    reader = WarcSource({"path": str(tmp_path), "minPartitions": "4"}).reader(schema)
    assert [len(partition.value) for partition in reader.partitions()] == [3] * 4
    payload_filter = sources.IsNotNull(("payload",))
    assert reader.pushFilters(
        [sources.EqualTo(("record_type",), "resource"), payload_filter]
    ) == [payload_filter]


@pytest.mark.parametrize("partition_bytes", [1500, 7000])
def test_large_archive_is_split_across_partitions(spark, tmp_path, partition_bytes):
    # Each block is itself a gzipped record stored uncompressed, so scanning for a gzip header
    # would find false record boundaries.
    blocks = [
        compress_record(format_record([], generate_text(9 * n, n).encode()), 1)
        for n in range(30)
    ]
    rows = [([("WARC-Type", "resource")], block) for block in blocks]
    input_df = create_df(
        spark, rows, "headers map<string, string>, block binary"
    ).coalesce(1)
    write_warc(input_df, str(tmp_path), level=0, split_bytes=2000)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1
    records_df = read_warc(
        spark, str(tmp_path), ["offset", "payload"], partition_bytes=partition_bytes
    )
    actual = sorted(
        records_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert [row.payload for row in actual] == blocks
    assert len({row.task for row in actual}) >= 3


def test_uncompressed_archive_is_split_at_indexed_offsets(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS * 3))
    expected = collect_rows(read_warc(spark, str(tmp_path), ["offset", "payload"]))
    (tmp_path / "a.warc.offsets").write_text(
        "".join(f"{offset}\n" for offset, _ in sorted(expected))
    )
    assert_rows(
        read_warc(spark, str(tmp_path), ["offset", "payload"], partition_bytes=40_000),
        expected,
    )


def test_files_pruned_by_name_are_not_opened(spark, tmp_path):
    (tmp_path / "good.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "bad.warc").write_bytes(b"damaged on purpose")
    assert read_warc(spark, str(tmp_path), where="file LIKE '%good.warc'").count() == 3
    assert read_warc(spark, str(tmp_path), where="file = 'another'").count() == 0
