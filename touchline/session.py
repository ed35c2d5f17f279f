"""SparkSession setup for the CLI, and library-specific session settings."""

import math
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.touchline.hotKeyRows"
TASK_ROWS_CONF = "spark.touchline.taskRows"
BROADCAST_BYTES_CONF = "spark.touchline.broadcastBytes"
SCAN_BYTES_CONF = "spark.touchline.scanBytes"
BUCKETS_CONF = "spark.touchline.buckets"
DATABASE_URL_CONF = "spark.touchline.databaseUrl"
DATABASE_CONNECTIONS_CONF = "spark.touchline.databaseConnections"

# Prefix for JDBC connection properties, such as "user" or "password".
DATABASE_PROPERTY_PREFIX = "spark.touchline.database."

# None of the settings below affect query results, so the library also works in any other session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming and iterative jobs rerun the same few hundred stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Choose broadcast joins from AQE runtime statistics, never from planner estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Match results compress very well, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Landing folders contain many small files; the default open cost packs only 32 into a task.
    "spark.sql.files.openCostInBytes": "256k",
    # Late updates are always accepted, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Upper bound on auto-tuned shuffle partitions, because Spark tracks every shuffle block.
MAX_TUNED_PARTITIONS = 10_000

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_TUNING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Values from ``settings`` and ``spark-submit`` override the preferred settings."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in PREFERRED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get(_INITIAL_PARTITIONS_CONF, "1")),
    )


def scan_bytes(spark: SparkSession) -> int:
    """Return the target compressed bytes per scan task, or 0 for no limit."""
    return int(spark.conf.get(SCAN_BYTES_CONF, str(8 * 2**20)))


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune partition sizes so that larger Parquet tables produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes. A match row takes about 14 bytes compressed but about 300 in a sort,
    so the default 128 MB split would need gigabytes of memory. Sizes are only lowered, and are not restored
    because Spark reads them at execution time. This is a no-op for a table that fits in one task.
    """
    target_bytes = scan_bytes(spark)
    if not 0 < target_bytes < table_bytes:
        return

    def get_conf_bytes(key: str) -> int:
        return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )

    with _TUNING_LOCK:
        if (split_bytes := get_conf_bytes(_MAX_PARTITION_BYTES_CONF)) > target_bytes:
            spark.conf.set(_MAX_PARTITION_BYTES_CONF, target_bytes)
            # Scale the open cost to keep the same number of small files per task.
            spark.conf.set(
                _OPEN_COST_CONF,
                get_conf_bytes(_OPEN_COST_CONF) * target_bytes // split_bytes,
            )
        spark.conf.set(
            _ADVISORY_PARTITION_BYTES_CONF,
            min(get_conf_bytes(_ADVISORY_PARTITION_BYTES_CONF), 2 * target_bytes),
        )
        if (
            num_partitions := min(
                math.ceil(2 * table_bytes / target_bytes), MAX_TUNED_PARTITIONS
            )
        ) > shuffle_partition_count(spark):
            spark.conf.set(_INITIAL_PARTITIONS_CONF, num_partitions)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(8 * 2**20)))


def is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether Spark may broadcast a table based on planner size estimates."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def bucket_count(spark: SparkSession) -> int:
    """Return the target number of buckets for a keyed table."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(spark.conf.get(BUCKETS_CONF, str(max(num_partitions, 16))))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows a task may hold in memory for one unsplittable unit of work."""
    return int(spark.conf.get(TASK_ROWS_CONF, "1000000"))
