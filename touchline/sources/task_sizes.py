"""Measure partition skew and plan repartitioning for scans that Spark cannot split."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from touchline.session import MAX_TUNED_PARTITIONS, scan_bytes

# A shuffle is only worth its cost when a scan task exceeds this multiple of the target size.
_TOLERANCE = 3

# Chunks of consecutive rows per task: enough for hash partitioning to produce roughly equal task sizes.
_RUNS_PER_TASK = 64


class TaskSizes(NamedTuple):
    """The number of non-empty ``tasks``, the row count of the ``largest``, and the ``total`` row count."""

    tasks: int
    largest: int
    total: int


def measure_task_sizes(df: DataFrame) -> TaskSizes:
    """Summarise row counts per task in a single job. For a Parquet table, no columns are read."""
    row_counts = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    stats = row_counts.agg(count("*"), F.max("count"), F.sum("count")).first()
    return TaskSizes(*(value or 0 for value in stats))


class RepartitionPlan(NamedTuple):
    """The target number of ``tasks``, and the SQL expression (``run``) for each scanned row's chunk ID."""

    tasks: int
    run: str


def plan_repartition(scan_df: DataFrame, table_bytes: int) -> RepartitionPlan | None:
    """Plan how to repartition a Parquet table with oversized row groups; return ``None`` if they fit a task.

    Spark assigns a whole row group to one task regardless of split size, and a typical 128 MB row group holds
    nine million matches. Consecutive rows stay together so partial aggregation remains effective. Chunk IDs
    derive from file position, so task retries are deterministic and duplicate rows spread across partitions.
    """
    max_bytes = scan_bytes(scan_df.sparkSession)
    if not 0 < _TOLERANCE * max_bytes < table_bytes:
        return None
    sizes = measure_task_sizes(scan_df)
    tasks = min(math.ceil(table_bytes / max_bytes), MAX_TUNED_PARTITIONS)
    rows_per_task = math.ceil(sizes.total / tasks)
    if sizes.largest <= _TOLERANCE * rows_per_task:
        return None
    chunk_size = math.ceil(rows_per_task / _RUNS_PER_TASK)
    return RepartitionPlan(
        tasks, f"xxhash64(_metadata.file_path, _metadata.row_index DIV {chunk_size})"
    )
