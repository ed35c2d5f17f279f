"""Publish Parquet tables atomically.

Overwriting a Parquet folder exposes partial writes and loses the old rows if the job fails.
Instead, every write goes to a new folder, and a small numbered release manifest lists the folders of each
table. Creating the manifest is the only step visible to readers, however many tables change::

    <root>/releases/0000000007.json
    <root>/tables/<table>/write_id=<id>/part-*.parquet

Nothing is ever deleted. ``superseded_folders`` lists what a retention policy may remove; the release
manifests must be retained.
"""

import copy
import json
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.concurrency import map_concurrently
from touchline.sources.folder import Folder

# Number of appended folders that are compacted into one, to keep reads cheap.
MAX_LAYERS = 16

# Internal partition column that only controls file layout and is hidden from readers.
BUCKET_COLUMN = "key_bucket"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""


class RowCountMismatchError(RuntimeError):
    """A table's row count differs from the number of rows loaded into it."""

    def __init__(self, table: str, expected: int, actual: int):
        super().__init__(f"{table} holds {actual} rows, but {expected} were loaded")


@dataclass
class _Table:
    schema: dict
    folders: list[str]
    partition_by: str | None = None
    appends: int = 0


def _release_file(release: int) -> str:
    return f"{release:010d}.json"


def _find_latest_release(releases: Folder) -> int:
    """Find the latest release number by exponential search. Relies on release numbers having no gaps."""
    latest, step = 0, 1
    while step:
        if releases.has(_release_file(latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


def _partition_value(folder: str) -> str:
    value = folder.rpartition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


class Warehouse:
    """A snapshot of the latest release under ``root``, plus any changes made through this instance.

    Changes become visible to other readers on ``commit``. Only one writer is supported at a time: a commit
    fails if another release was published after this instance was opened. Different tables may be written
    from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._releases = Folder(spark, f"{self.root}/releases")
        self.release = _find_latest_release(self._releases)
        manifest = (
            json.loads(self._releases.read_text(_release_file(self.release)))
            if self.release
            else {}
        )
        self.labels: dict = manifest.get("labels", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, partitions: Container[str] | None = None) -> DataFrame:
        """Read a snapshot of a table. Raises ``TableNotFoundError`` if it does not exist.

        If ``partitions`` is given, all other partitions are pruned before their files are listed.
        """
        table = self._table(name)
        folders = [
            path
            for path in table.folders
            if partitions is None or _partition_value(path) in partitions
        ]
        df = self._scan(name, folders, StructType.fromJson(table.schema))
        return (
            df.fillna("", [table.partition_by]).drop(BUCKET_COLUMN)
            if table.partition_by
            else df
        )

    def read_buckets(self, name: str, buckets: Container[str]) -> DataFrame:
        """Read the given buckets, keeping ``BUCKET_COLUMN`` so the caller can rewrite them."""
        table = self._table(name)
        folders = [path for path in table.folders if _partition_value(path) in buckets]
        return self._scan(name, folders, StructType.fromJson(table.schema)).fillna(
            "", [BUCKET_COLUMN]
        )

    def location(self, name: str) -> str:
        """Return the location of an unpartitioned, single-folder table, for readers that need a path."""
        table = self._table(name)
        if table.partition_by or len(table.folders) != 1:
            raise ValueError(f"{name} is not stored as a single folder")
        return f"{self._base(name)}/{table.folders[0]}"

    def partitions(self, name: str) -> set[str]:
        """Return a partitioned table's partition values, or an empty set if the table does not exist."""
        return (
            set(map(_partition_value, self._tables[name].folders))
            if name in self
            else set()
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier releases and interrupted writes that this release does not reference."""
        unreferenced = []
        for name in Folder(self.spark, f"{self.root}/tables").names():
            table = self._tables.get(name, _Table({}, []))
            active = {folder.partition("/")[0] for folder in table.folders}
            table_dir = Folder(self.spark, self._base(name))
            unreferenced += [
                f"{table_dir.path}/{folder}"
                for folder in table_dir.names()
                if folder not in active
            ]
        return unreferenced

    def replace(self, name: str, rows: DataFrame) -> None:
        """Create or fully overwrite a table. The schema may change."""
        self._tables[name] = _Table(rows.schema.jsonValue(), [self._write(name, rows)])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently."""
        map_concurrently(self.spark, lambda table: self.replace(*table), tables.items())

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to an append-only table, creating it if it does not exist.

        Tiered compaction keeps the folder count logarithmic in the number of appends.
        """
        folder = self._write(name, rows)
        table = self._tables.setdefault(name, _Table(rows.schema.jsonValue(), []))
        table.folders.append(folder)
        table.appends = tier_writes = table.appends + 1
        while tier_writes % MAX_LAYERS == 0:
            tier_df = self._scan(name, table.folders[-MAX_LAYERS:], rows.schema)
            table.folders[-MAX_LAYERS:] = [self._write(name, tier_df)]
            tier_writes //= MAX_LAYERS

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and those listed in ``values`` even if now empty.

        All other partitions are left untouched. ``column`` must contain non-null strings.
        """
        write_dir = self._write(name, rows, [column])
        added = [
            f"{write_dir}/{part}"
            for part in Folder(self.spark, f"{self._base(name)}/{write_dir}").names()
        ]
        replaced_values = {*values, *map(_partition_value, added)}
        existing = self._tables[name].folders if name in self else []
        retained = [
            folder
            for folder in existing
            if _partition_value(folder) not in replaced_values
        ]
        self._tables[name] = _Table(
            rows.schema.jsonValue(), retained + added, partition_by=column
        )

    def commit(self, **labels) -> None:
        """Publish all changes as the next release. ``labels`` are stored with it and carried forward."""
        release = self.release + 1
        labels = {**self.labels, **labels}
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest_json = json.dumps(
            {"release": release, "labels": labels, "tables": tables}
        )
        self._releases.create_text(_release_file(release), manifest_json)
        self.release, self.labels = release, labels

    def publish(self, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Overwrite the given tables and commit."""
        self.replace_all(tables)
        self.commit()
        return self

    def draft(self) -> "Warehouse":
        """Return a warehouse with the same root and no tables or labels, to stage changes for ``adopt``."""
        draft = copy.copy(self)
        draft.labels, draft._tables = {}, {}
        return draft

    def adopt(self, draft: "Warehouse") -> None:
        """Merge in a draft's tables and labels, to be published by the next commit. No files are moved."""
        self._tables |= draft._tables
        self.labels |= draft.labels

    @staticmethod
    def new_folder_name() -> str:
        """Generate a unique Hive-style folder name, so Spark can read several writes as one table."""
        return f"write_id=w{uuid.uuid4().hex}"

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise TableNotFoundError(f"no table {name} in {self.root}")
        return self._tables[name]

    def _base(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> str:
        folder = self.new_folder_name()
        rows.write.parquet(f"{self._base(name)}/{folder}", partitionBy=partition_by)
        return folder

    def _scan(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        base_path = self._base(name)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema.toNullable()
        )
