"""Write WARC archives with payload deduplication."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    struct,
    when,
)

from touchline.llm.arrays import Batches
from touchline.llm.files import OutputFolder
from touchline.llm.storage import with_join_hint, workspace
from touchline.llm.texts import slice_batches
from touchline.llm.warc_records import OFFSETS_SUFFIX, format_record, compress_record
from touchline.operators.skew import lookup_join

# WARC extension header that stores the page id.
PAGE_ID = "Page-ID"

# Standard profile URI for a revisit record whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTROL_CHARS_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


def write_warc(
    records: DataFrame,
    path: str,
    file_bytes: int = 2**30,
    level: int = 3,
    split_bytes: int = 2**22,
) -> None:
    """Write rows of ``headers`` (a map) and ``block`` as gzipped WARC files in a new shared directory.

    Each task writes its own files, rolling over after ``file_bytes``. Files larger than ``split_bytes`` get
    a sidecar index of record offsets, about ``split_bytes`` apart, so they can be read in parallel.
    Null-valued headers are omitted, control characters in the remaining headers are percent-encoded, and a
    null block is written as empty.
    """
    folder = OutputFolder(path)
    df = records.select("headers", coalesce("block", lit(b"")).alias("block"))
    write_partition = partial(_write_files, folder, file_bytes, level, split_bytes)
    staged_files = df.mapInArrow(
        write_partition, "archive string, offsets string"
    ).collect()
    names = {
        file.archive: f"part-{index:06d}.warc.gz"
        for index, file in enumerate(staged_files)
    }
    names |= {
        file.offsets: names[file.archive] + OFFSETS_SUFFIX
        for file in staged_files
        if file.offsets
    }
    folder.publish(list(names), list(names.values()))


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest alone: the page with the smallest
    id becomes a ``response`` record and its duplicates become ``revisit`` records that reference it.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Rows with a null id,
    and all rows tied for the smallest id, are written as responses. Other columns are ignored. Empty input
    produces an empty directory.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    uri = coalesce("url", lit("about:blank")).alias("uri")
    df = pages.select(
        col("page_id").cast("long").alias("page_id"), uri, payload.alias("payload")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id(date)
    )
    with workspace(pages.sparkSession) as materialize:
        eligible_df = df.filter(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        digests = materialize(eligible_df.drop("payload"))
        groups = digests.groupBy("digest").agg(
            F.min(struct("page_id", "record_id", "uri")).alias("original"),
            F.max("page_id").alias("last"),
        )
        originals = materialize(groups.filter("last > original.page_id").drop("last"))
        duplicates = lookup_join(digests, originals, ["digest"]).filter(
            "page_id > original.page_id"
        )
        revisits = materialize(duplicates.select("record_id", "original").distinct())
        write_warc(
            _to_warc_records(
                df.join(with_join_hint(revisits), "record_id", "left"), date
            ),
            path,
        )


def _record_id(date: str) -> Column:
    """Derive a UUIDv8 from the record's content so that task retries produce the same id."""
    hex_digest = sha2(concat_ws(" ", lit(date), "page_id", "digest", "uri"), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _to_warc_records(df: DataFrame, date: str) -> DataFrame:
    is_revisit = col("original").isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    ).cast("binary")
    return df.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )


def _members(level: int, batches: Batches) -> Iterator[bytes]:
    escape = partial(_CONTROL_CHARS_PATTERN.sub, lambda match: quote(match[0]))
    for batch in slice_batches(batches, column="block"):
        for headers, block in zip(
            batch["headers"].to_pylist(), batch["block"].to_pylist(), strict=True
        ):
            escaped_headers = [
                (escape(name), escape(value))
                for name, value in headers or ()
                if value is not None
            ]
            yield compress_record(format_record(escaped_headers, block), level)


def _write_files(
    folder: OutputFolder,
    file_bytes: int,
    level: int,
    split_bytes: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    members = _members(level, batches)
    for member in members:
        archive_file, stream = folder.create_hidden()
        offsets = [0]
        with stream:
            while member:
                if stream.tell() >= offsets[-1] + split_bytes:
                    offsets.append(stream.tell())
                stream.write(member)
                member = stream.tell() < file_bytes and next(members, None)
        offsets_file = _write_offsets(folder, offsets) if len(offsets) > 1 else None
        yield pa.record_batch(
            {
                "archive": [archive_file],
                "offsets": pa.array([offsets_file], pa.string()),
            }
        )


def _write_offsets(folder: OutputFolder, offsets: list[int]) -> str:
    temp_file, stream = folder.create_hidden()
    with stream:
        stream.write("".join(f"{offset}\n" for offset in offsets).encode())
    return temp_file
