"""Keyed tables whose upsert cost scales with the size of the change rather than the table.

Tables are stored as Parquet and partitioned into buckets by hash and, for dated rows, by week. Updates span
few weeks, so each one reads and rewrites only a few buckets.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    weekofyear,
    xxhash64,
)

from touchline.functions.parsing import parse_date_sql
from touchline.operators.skew import (
    find_hot_keys,
    join_on,
    lookup_join,
    split_by_bloom_filter,
    estimate_size_bytes,
)
from touchline.session import broadcast_bytes, bucket_count
from touchline.sources.scratch import checkpointed
from touchline.sources.task_sizes import measure_task_sizes
from touchline.sources.warehouse import BUCKET_COLUMN, Warehouse

# Large merges rewrite each bucket in slices of about this many rows.
SLICE_ROWS = 200_000

# For a task that writes to every bucket: the target rows per file, and the maximum rows it may sort.
FILE_ROWS = 10_000
MAX_WRITER_ROWS = 2_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A table bucketed by the ``hashed`` columns and an optional SQL date expression, ``day``.

    Both must be derivable from the row's key.
    """

    name: str
    hashed: Sequence[str]
    day: str | None = None

    @classmethod
    def of_matches(
        cls, name: str, hashed: Sequence[str] = ("league", "hometeam")
    ) -> "KeyedTable":
        """Define a table whose key includes the raw string columns that identify a match."""
        return cls(name, hashed, parse_date_sql("date_text"))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the full table."""
        return warehouse.read(self.name)

    def near(
        self, warehouse: Warehouse, keys: DataFrame, any_day: bool = False
    ) -> DataFrame:
        """Read the buckets that ``keys`` map to. With ``any_day``, the keys do not need a date."""
        return warehouse.read(self.name, self._touched(warehouse, keys, any_day))

    def lookup(
        self,
        warehouse: Warehouse,
        keys: DataFrame,
        template_df: DataFrame,
        any_day: bool = False,
    ) -> DataFrame:
        """Return the rows matching the distinct ``keys``, with the columns of ``template_df``.

        The result is empty if the table does not exist.
        """
        if self.name not in warehouse:
            return template_df.limit(0)
        rows = lookup_join(
            self.near(warehouse, keys, any_day), keys, keys.columns, "left_semi"
        )
        return rows.select(*template_df.columns)

    def create(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Create or overwrite the table with ``rows``."""
        self._write(warehouse, rows, warehouse.partitions(self.name))

    def load(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Like ``create`` for materialized rows, but skip the shuffle if each task can fill a file per bucket.

        Partitions are coalesced to reach that size, provided tasks stay bounded and no core is left idle.
        """
        task_sizes = measure_task_sizes(rows)
        rows_per_writer = FILE_ROWS * self._buckets(warehouse)
        num_writers = task_sizes.total // rows_per_writer
        num_cores = warehouse.spark.sparkContext.defaultParallelism
        if (
            rows_per_writer <= MAX_WRITER_ROWS
            and 0 < min(task_sizes.tasks, num_cores) <= num_writers
        ):
            coalesced = self._bucketed(warehouse, rows).coalesce(num_writers)
            warehouse.replace_partitions(
                self.name, coalesced, BUCKET_COLUMN, warehouse.partitions(self.name)
            )
        else:
            self.create(warehouse, rows)

    def replace(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        keys: DataFrame,
        deleted_keys: DataFrame | None = None,
    ) -> None:
        """Replace all existing rows for ``keys`` with ``rows``, whose keys must be a subset of ``keys``.

        The table is created on first use. On later writes, columns missing from ``rows`` are set to null.
        Pass keys with no replacement row as ``deleted_keys`` to avoid shuffling the other keys in a large merge.
        """
        if self.name not in warehouse:
            self.create(warehouse, rows)
        elif bucket_key_counts := self._keys_by_bucket(warehouse, keys):
            existing = warehouse.read_buckets(self.name, bucket_key_counts)
            rows = rows.to(existing.drop(BUCKET_COLUMN).schema.toNullable())
            if estimate_size_bytes(keys) <= broadcast_bytes(warehouse.spark):
                unchanged = join_on(
                    existing.drop(BUCKET_COLUMN),
                    keys,
                    keys.columns,
                    "left_anti",
                    broadcast=True,
                )
                self._write(warehouse, unchanged.union(rows), bucket_key_counts)
            else:
                self._merge(
                    warehouse, existing, rows, keys, deleted_keys, bucket_key_counts
                )

    def _merge(
        self,
        warehouse: Warehouse,
        existing: DataFrame,
        rows: DataFrame,
        keys: DataFrame,
        deleted_keys: DataFrame | None,
        bucket_key_counts: Mapping[str, int],
    ) -> None:
        """Implement ``replace`` for large key sets, using one shuffle to co-locate rows by key and bucket.

        Rows ruled out by the Bloom filter are already bucketed and are copied without a shuffle. The remaining
        candidates are checkpointed so that computing their statistics does not rescan the buckets.
        """
        unchanged, candidates = split_by_bloom_filter(
            existing, keys.to(existing.select(*keys.columns).schema.toNullable())
        )
        candidates = checkpointed(candidates)
        hot_keys = find_hot_keys(candidates, keys.columns)
        salted_key = [*keys.columns, "_salt"]
        num_slices = math.ceil(
            (candidates.count() + 2 * sum(bucket_key_counts.values()))
            / (len(bucket_key_counts) * SLICE_ROWS)
        )
        old_rows = hot_keys.scatter(candidates, "_salt").withColumn("_role", lit("old"))
        new_rows = hot_keys.scatter(rows, "_salt").withColumn("_role", lit("new"))
        # A new row replaces old rows with the same salted key, so only deleted and hot keys need tombstones.
        tombstones = (
            keys
            if deleted_keys is None
            else deleted_keys.unionByName(hot_keys.separate(keys)[1])
        )
        changes = new_rows.unionByName(
            hot_keys.replicate(tombstones, "_salt").withColumn("_role", lit("key")),
            True,
        )
        combined = old_rows.unionByName(self._bucketed(warehouse, changes))
        sliced = combined.withColumn(
            "_slice", pmod(F.hash(*salted_key), lit(num_slices))
        )
        is_replaced = bool_or(col("_role") != "old").over(
            Window.partitionBy(BUCKET_COLUMN, "_slice", *salted_key)
        )
        flagged = sliced.repartition(BUCKET_COLUMN, "_slice").withColumn(
            "_replaced", is_replaced
        )
        merged = flagged.filter("_role = 'new' OR NOT _replaced").drop(
            "_salt", "_role", "_slice", "_replaced"
        )
        warehouse.replace_partitions(
            self.name, unchanged.union(merged), BUCKET_COLUMN, bucket_key_counts
        )

    def _write(
        self, warehouse: Warehouse, rows: DataFrame, replaced_buckets: Iterable[str]
    ) -> None:
        bucketed = self._bucketed(warehouse, rows)
        warehouse.replace_partitions(
            self.name,
            bucketed.hint("rebalance", BUCKET_COLUMN),
            BUCKET_COLUMN,
            replaced_buckets,
        )

    def _bucketed(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET_COLUMN, concat_ws("-", *self._parts(warehouse)))

    def _touched(
        self, warehouse: Warehouse, keys: DataFrame, any_day: bool = False
    ) -> set[str]:
        """Return the buckets that ``keys`` map to. The result is bounded by the table's fixed bucket count."""
        bucket_ids = set(self._keys_by_bucket(warehouse, keys, any_day))
        if any_day:
            return {
                bucket
                for bucket in warehouse.partitions(self.name)
                if bucket.split("-")[0] in bucket_ids
            }
        return bucket_ids

    def _keys_by_bucket(
        self, warehouse: Warehouse, keys: DataFrame, any_day: bool = False
    ) -> dict[str, int]:
        """Count keys per bucket, or per hash prefix if ``any_day`` is set."""
        bucket_exprs = self._parts(warehouse)[: 1 if any_day else 2]
        return dict(keys.groupBy(concat_ws("-", *bucket_exprs)).count().collect())

    def _buckets(self, warehouse: Warehouse) -> int:
        # The bucket count is fixed by the warehouse's first keyed table.
        return warehouse.labels.setdefault("buckets", bucket_count(warehouse.spark))

    def _parts(self, warehouse: Warehouse) -> list[Column]:
        num_buckets = self._buckets(warehouse)
        if self.day is None:
            return [pmod(xxhash64(*self.hashed), num_buckets)]
        buckets_per_dim = math.isqrt(num_buckets)
        week = coalesce(weekofyear(expr(self.day)), lit(0))
        return [pmod(xxhash64(*self.hashed), buckets_per_dim), week % buckets_per_dim]
