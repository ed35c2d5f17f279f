"""Skew-aware row numbering within groups.

A window sorts each group in a single task. That works for a league of twenty teams, but not for an open
league whose team count grows with the data. These operators check group sizes first. Small groups use a
window; hot groups are range-partitioned, numbered per partition, and offset by the preceding row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from touchline.concurrency import map_concurrently
from touchline.operators.skew import HotKeys, find_hot_keys, join_on
from touchline.session import shuffle_partition_count
from touchline.sources.scratch import checkpointed

SortOrder = Sequence[Column | str]


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], **orders: SortOrder
) -> DataFrame:
    """Add one ``bigint`` column per keyword argument, numbering each group's rows from 1 in that sort order.

    Each sort order must be free of ties. ``rows`` is evaluated eagerly, and only once.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {
                name: F.row_number().over(window.orderBy(*order)).cast("long")
                for name, order in orders.items()
            }
        )

    rows = checkpointed(rows)
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return apply_window(rows)
    regular_rows, hot_rows = hot_keys.separate(rows)
    return apply_window(regular_rows).unionByName(
        _add_row_numbers_per_order(hot_rows, hot_keys, orders)
    )


def with_offset_value(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    column: str,
    offset: int,
    name: str,
) -> DataFrame:
    """Add each row's ``position`` in its group, and ``lead(column, offset)`` as the column ``name``.

    An offset of -1 refers to the previous row. The value is null when the offset falls outside the group.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        position = F.row_number().over(window).cast("long")
        return df.withColumns(
            {"position": position, name: lead(column, offset).over(window)}
        )

    rows = checkpointed(rows)
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return apply_window(rows)
    regular_rows, hot_rows = hot_keys.separate(rows)
    hot_rows = _add_row_numbers_by_slice(hot_rows, hot_keys, order, "position")
    shifted = hot_rows.select(
        *by, (col("position") - offset).alias("position"), col(column).alias(name)
    )
    return apply_window(regular_rows).unionByName(
        join_on(hot_rows, shifted, [*by, "position"], "left")
    )


def prepend_group_hash(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``rows`` with a ``group_hash`` column, and the grouping columns ``by`` with that hash prepended.

    Spark's sort compares an eight-byte prefix of the first key before comparing full rows. A hash prefix
    distinguishes groups, whereas the prefix of a league name is the same for all of its teams.
    """
    return rows.withColumn("group_hash", xxhash64(*by)), ["group_hash", *by]


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``int`` column ``name``.

    Spark applies the limit before and after the shuffle, so a hot group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)


def _add_row_numbers_per_order(
    rows: DataFrame, hot: HotKeys, orders: Mapping[str, SortOrder]
) -> DataFrame:
    """Number each sort order concurrently on a narrow projection, so full rows are shuffled only once."""
    if len(orders) == 1:
        return _add_row_numbers_by_slice(rows, hot, *orders.values(), *orders)
    rows = checkpointed(rows.withColumn("_row", monotonically_increasing_id()))

    def compute_row_numbers(name: str) -> DataFrame:
        return _add_row_numbers_by_slice(
            rows, hot, orders[name], name, [*hot.columns, "_row"]
        ).select("_row", name)

    for numbered in map_concurrently(rows.sparkSession, compute_row_numbers, orders):
        rows = join_on(rows, numbered, ["_row"], null_safe=False)
    return rows.drop("_row")


def _add_row_numbers_by_slice(
    rows: DataFrame,
    hot: HotKeys,
    order: SortOrder,
    name: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    by = hot.columns
    num_partitions = min(
        sum(hot.pieces.values()), shuffle_partition_count(rows.sparkSession)
    )
    ordered = (
        rows.repartitionByRange(num_partitions, *by, *order)
        .sortWithinPartitions(*by, *order)
        .select(*columns)
    )
    # Range boundaries are sampled and can change on recomputation, so checkpoint before counting rows.
    partitioned = checkpointed(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy(*by, "_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = sizes.select(
        *by, "_slice", (cumulative_count - col("last")).alias("_shift")
    )
    # Groups are contiguous, so the number of offsets is at most the number of groups plus partitions.
    joined = join_on(partitioned, offsets, [*by, "_slice"], broadcast=hot.is_complete)
    return joined.withColumn(name, col("_serial") + col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )
