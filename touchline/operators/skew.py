"""Detect hot keys and handle data skew in joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from touchline.functions.arithmetic import sum_or_zero
from touchline.functions.identifiers import quoted
from touchline.session import (
    broadcast_bytes,
    is_auto_broadcast_enabled,
    hot_key_rows,
    shuffle_partition_count,
)
from touchline.sources.scratch import checkpointed
from touchline.sources.tables import literal_table

# Maximum number of hot keys tracked, largest first. At this limit, all untracked keys are salted with the
# bucket count of the smallest tracked key.
MAX_HOT_KEYS = 10_000

# Per-field overhead in a broadcast table, excluding the field's text.
_FIELD_BYTES = 24

# Maximum number of 64-bit words in the Bloom filter bitmap, so that it is always safe to broadcast.
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of ``columns``, with ``pieces`` mapping each key's hash to its number of salt buckets.

    It holds at most ``MAX_HOT_KEYS`` pairs of integers, so it is always safe to broadcast.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_complete(self) -> bool:
        """Whether every untracked key is known to be within the hot key threshold."""
        return len(self.pieces) < MAX_HOT_KEYS

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose keys are known not to be hot, and all others."""
        if not self.is_complete:
            return rows.limit(0), rows
        tagged_df = self._with_pieces(rows)
        return tagged_df.filter("_pieces = 1").drop("_pieces"), tagged_df.filter(
            "_pieces > 1"
        ).drop("_pieces")

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the row's values and partition ID, so it is deterministic across task
        retries and exact duplicates in different partitions still spread across buckets.
        """
        row_hash = xxhash64(spark_partition_id(), *map(quoted, rows.columns))
        return (
            self._with_pieces(rows)
            .withColumn(salt_col, pmod(row_hash, "_pieces").cast("int"))
            .drop("_pieces")
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        salt_values = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(rows).withColumn(salt_col, salt_values).drop("_pieces")

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("_pieces", lit(1))
        bucket_counts = literal_table(
            rows.sparkSession, list(self.pieces.items()), "_hash bigint, _pieces int"
        )
        joined_df = rows.join(
            F.broadcast(bucket_counts), xxhash64(*self.columns) == col("_hash"), "left"
        )
        default_buckets = 1 if self.is_complete else min(self.pieces.values())
        return joined_df.withColumn(
            "_pieces", coalesce("_pieces", lit(default_buckets))
        ).drop("_hash")


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], weight: Column | str | None = None
) -> HotKeys:
    """Find the keys whose row count, or total ``weight``, exceeds the session's hot key threshold.

    This runs one job, which aggregates before the shuffle. Pass a DataFrame that is cheap to recompute.
    """
    threshold = hot_key_rows(rows.sparkSession)
    num_partitions = shuffle_partition_count(rows.sparkSession)
    size = count("*") if weight is None else F.sum(weight)
    key_sizes = rows.groupBy(xxhash64(*columns)).agg(size.alias("size"))
    top_keys = (
        key_sizes.filter(col("size") > threshold)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        tuple(columns),
        {
            key: min(math.ceil(size / threshold), 4 * num_partitions)
            for key, size in top_keys
        },
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size of ``rows`` in bytes. This runs one job."""
    row_text = concat_ws(
        "", *(col(quoted(column)).cast("string") for column in rows.columns)
    )
    return rows.agg(
        sum_or_zero(octet_length(row_text) + _FIELD_BYTES * len(rows.columns))
    ).first()[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches for ``keys``, without shuffling the rows.

    Each key sets one bit of a bitmap, so the false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = checkpointed(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined_df = rows.join(F.broadcast(bitmap), word_index == col("_word"), "left")
    is_absent = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    return joined_df.filter(is_absent).drop(*bitmap.columns), joined_df.filter(
        ~is_absent
    ).drop(*bitmap.columns)


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
    null_safe: bool = True,
) -> DataFrame:
    """Join on columns with the same name on both sides, keeping the left side's join keys.

    Null keys match each other if ``null_safe``. Disable it for keys that are never null, so that Spark can
    reuse the existing partitioning of either side.

    Unless the caller opts to ``broadcast`` the right side, adaptive query execution picks the strategy from
    runtime sizes. A sort-merge join is forced only if the session would auto-broadcast based on the
    compressed size of source files, which can underestimate the real size by a factor of 100.
    """
    right_aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        col(column).eqNullSafe(col(alias)) if null_safe else col(column) == col(alias)
        for column, alias in right_aliases.items()
    ]
    right = right.withColumnsRenamed(right_aliases)
    if broadcast or is_auto_broadcast_enabled(right.sparkSession):
        right = right.hint("broadcast" if broadcast else "merge")
    return left.join(right, conditions, how).drop(*right_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key, using ``join_on``.

    Hot keys are salted to spread their rows across tasks, and only their lookup rows are replicated.
    ``how`` must be an inner join or any kind of left join. Pass ``hot`` if the hot keys are already known.
    """
    if hot := find_hot_keys(rows, on) if hot is None else hot:
        rows = hot.scatter(rows, "_salt")
        lookup = hot.replicate(lookup, "_salt")
        on = [*on, "_salt"]
    return join_on(rows, lookup, on, how, null_safe=null_safe).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Broadcast join a materialized ``lookup`` if it is small enough, otherwise fall back to ``salted_join``.

    Pass ``size`` if the lookup has already been measured with ``estimate_size_bytes``.
    """
    size = estimate_size_bytes(lookup) if size is None else size
    if size <= broadcast_bytes(rows.sparkSession):
        return join_on(rows, lookup, on, how, broadcast=True, null_safe=null_safe)
    return salted_join(rows, lookup, on, how, null_safe=null_safe)


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    *agg_exprs: Column,
    hot: HotKeys | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this avoids shuffling a hot group into one task."""
    return salted_join(
        rows,
        rows.groupBy(*group_cols).agg(*agg_exprs),
        group_cols,
        hot=hot,
        null_safe=null_safe,
    )
