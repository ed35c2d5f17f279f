"""A Spark data source for WARC archives that filters on headers before it decodes payloads."""

import heapq
import io
import json
import math
import operator
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as sources
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.files import resolve_uri, list_visible_files
from touchline.llm.warc_records import (
    OFFSETS_SUFFIX,
    WarcRecord,
    scan_records,
    split_http,
)

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_OTHER_COLUMNS = {
    "content_length": "long",
    "file": "string",
    "offset": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}
_BLOCK_COLUMNS = {"http_head", "payload"}

_COMPARISONS = {
    sources.EqualTo: operator.eq,
    sources.GreaterThan: operator.gt,
    sources.GreaterThanOrEqual: operator.ge,
    sources.LessThan: operator.lt,
    sources.LessThanOrEqual: operator.le,
    sources.In: lambda value, options: value in options
    or (None if None in options else False),
    sources.StringStartsWith: str.startswith,
    sources.StringEndsWith: str.endswith,
    sources.StringContains: operator.contains,
}

_BATCH_ROWS, _BATCH_BYTES = 4096, 2**22
_BUFFER_BYTES = 2**20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    more_headers: Mapping[str, str] | None = None,
    where: Column | str = "true",
    partition_bytes: int = 2**27,
) -> DataFrame:
    """Read an archive, or the ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    The columns are the headers in ``HEADER_COLUMNS`` and ``more_headers`` (column name to header name), null
    when absent; ``content_length``, ``file`` and ``offset``; a ``headers`` map keyed by lowercase name; and
    the content block, as ``http_head`` and ``payload`` for HTTP messages and only ``payload`` otherwise.

    Predicates in ``where`` on a single header, the length, file or offset are pushed down and evaluated
    before the content block is read. Spark does not prune columns for Python data sources, so list the ones
    you need in ``columns``. Blocks are only decoded if ``http_head`` or ``payload`` is selected. An empty
    directory returns no rows, and a corrupt file raises an error that includes its path.

    Files that ``where`` excludes by name are never opened. A file larger than ``partition_bytes`` is split
    across tasks if it has a sidecar offset index, such as the one ``write_warc`` writes.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).options(
        columns=",".join(columns or ()),
        headers=json.dumps(dict(more_headers or {})),
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 reuses the filters last pushed to a loaded Python source for all later queries on it. The
    # always-true filter is a pushdown barrier, so each of those queries pushes down only ``where``.
    return reader.load(path).where(where).where(spark_partition_id() >= 0)


class WarcSource(sources.DataSource):
    """The ``warc`` data source. ``read_warc`` documents its columns and sets its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        types = dict.fromkeys(self._headers(), "string") | _OTHER_COLUMNS
        names = (
            self.options["columns"].split(",") if self.options.get("columns") else types
        )
        return ", ".join(f"`{name}` {types[name]}" for name in names)

    def reader(self, schema: StructType) -> "WarcReader":
        partitioning = int(self.options.get("partitionBytes", 2**27)), int(
            self.options.get("minPartitions", 1)
        )
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self._headers(),
            *partitioning,
        )

    def _headers(self) -> dict[str, str]:
        return HEADER_COLUMNS | json.loads(self.options.get("headers", "{}"))


class FileSplit(NamedTuple):
    """A range of ``size`` bytes at offset ``start`` in a file of ``file_size`` bytes."""

    path: str
    file_size: int
    start: int
    size: int

    def record_bounds(self, filesystem: fs.FileSystem) -> list[int]:
        """Return the start and end offsets, each aligned forward to a known record boundary."""
        bounds = [self.start, self.start + self.size]
        if self.size == self.file_size:
            return bounds
        with filesystem.open_input_stream(self.path + OFFSETS_SUFFIX) as index_file:
            offsets = sorted([0, *map(int, index_file.read().split()), self.file_size])
        return [offsets[bisect_left(offsets, bound)] for bound in bounds]


class WarcReader(sources.DataSourceReader):
    """Reader for a single scan of WARC files."""

    def __init__(
        self,
        path: str,
        schema: pa.Schema,
        headers: dict[str, str],
        partition_bytes: int,
        min_partitions: int,
    ):
        self._path, self._schema = path, schema
        self._headers = {column: header.lower() for column, header in headers.items()}
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._tests: list[tuple[str, Callable]] = []

    def pushFilters(self, filters: list[sources.Filter]) -> Iterable[sources.Filter]:
        """Push down supported filters on record metadata and return the rest for Spark to evaluate."""
        pushable_attributes = {
            (name,) for name in (*self._headers, "content_length", "file", "offset")
        }
        unsupported_filters = []
        for condition in filters:
            attribute = (
                condition.child if isinstance(condition, sources.Not) else condition
            ).attribute
            if attribute in pushable_attributes and (
                predicate := _filter_to_predicate(condition)
            ):
                self._tests.append((attribute[0], predicate))
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> Sequence[sources.InputPartition]:
        """Assign each file split, largest first, to the partition with the fewest bytes."""
        splits = sorted(self._stretches(), key=lambda split: -split.size)
        partitions_by_size = math.ceil(
            sum(split.size for split in splits) / self._partition_bytes
        )
        target_partitions = max(partitions_by_size, self._min_partitions)
        heap = [
            (0, partition_id, [])
            for partition_id in range(max(min(target_partitions, len(splits)), 1))
        ]
        for split in splits:
            size, partition_id, assigned_splits = heap[0]
            assigned_splits.append(split)
            heapq.heapreplace(heap, (size + split.size, partition_id, assigned_splits))
        return [
            sources.InputPartition(assigned_splits)
            for _, _, assigned_splits in sorted(heap, reverse=True)
        ]

    def read(self, partition: sources.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _stretches(self) -> Iterator[FileSplit]:
        """Yield file splits. Files without an offset index are not split, as a payload can resemble a record."""
        file_sizes = {file.path: file.size for file in list_visible_files(self._path)}
        file_predicates = [pred for column, pred in self._tests if column == "file"]
        for path, size in file_sizes.items():
            if (
                size
                and path.endswith((".warc", ".warc.gz"))
                and all(pred(path) for pred in file_predicates)
            ):
                split_size = (
                    self._partition_bytes
                    if path + OFFSETS_SUFFIX in file_sizes
                    else size
                )
                for start in range(0, size, split_size):
                    yield FileSplit(path, size, start, min(split_size, size - start))

    def _rows(self, splits: list[FileSplit]) -> Iterator[dict]:
        filesystem, _ = resolve_uri(self._path)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for split in splits:
            path = split.path
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    for record in scan_records(file, *split.record_bounds(filesystem)):
                        row = {
                            column: record.headers.get(header)
                            for column, header in self._headers.items()
                        }
                        row.update(
                            content_length=record.unread,
                            file=path,
                            offset=record.offset,
                        )
                        if all(pred(row[column]) for column, pred in self._tests):
                            row["headers"] = record.headers
                            yield (
                                row | _read_block_columns(record)
                                if needs_block
                                else row
                            )
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error


def _read_block_columns(record: WarcRecord) -> dict:
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    http_head, payload = split_http(record.read()) if is_http else (None, record.read())
    return {"http_head": http_head, "payload": payload}


def _filter_to_predicate(condition: sources.Filter) -> Callable | None:
    """Convert a filter to a predicate that uses None for SQL UNKNOWN. Return None if it is unsupported."""
    if isinstance(condition, sources.Not):
        predicate = _filter_to_predicate(condition.child)
        return predicate and (
            lambda value: None if (result := predicate(value)) is None else not result
        )
    if isinstance(condition, sources.IsNull):
        return lambda value: value is None
    if isinstance(condition, sources.IsNotNull):
        return lambda value: value is not None
    if isinstance(condition, sources.EqualNullSafe):
        return lambda value: value == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda value: None if value is None else compare(value, condition.value)
    )
