"""Run live views of the result feed with exactly-once semantics.

Updates can arrive days late and must still be applied, so there are no watermarks and state never expires.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.scratch import spilled
from touchline.sources.tables import SCHEMAS
from touchline.sources.warehouse import Warehouse

# Number of salt buckets used to partially deduplicate an update before its duplicates reach a single task.
COPY_GROUPS = 1024


class LiveView(ABC):
    """A set of published tables maintained incrementally from the feed."""

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the change stream passed to ``apply``. Its aggregations emit every key with new input."""
        return feed

    @abstractmethod
    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        """Write the changes from one micro-batch. The caller is responsible for committing."""

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the view's current rows."""


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the result feed as a stream from a single Parquet file or a folder of incoming files."""
    reader = spark.readStream.schema(SCHEMAS["result_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    folder, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def dedupe_updates(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``update_id``, salting first to avoid skew from heavily redelivered updates."""
    salted = feed.withColumn("copy_group", spark_partition_id() % COPY_GROUPS)
    return (
        salted.dropDuplicates(["update_id", "copy_group"])
        .dropDuplicates(["update_id"])
        .drop("copy_group")
    )


def start_query(
    writer: DataStreamWriter, target: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored alongside its tables.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query stops once it has caught up.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def follow(
    view: LiveView, feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume the query that maintains a view. Each view needs its own ``target``.

    Writes are idempotent: the batch ID is committed atomically with the tables, so a micro-batch that Spark
    replays after a restart is not applied again.
    """
    spark = feed.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully materialised, exactly once, for Spark to advance its state.
        with spilled(batch_df, spark) as changes:
            warehouse = Warehouse(spark, target)
            if batch_id > warehouse.labels.get("batch_id", -1):
                view.apply(warehouse, changes)
                warehouse.commit(batch_id=batch_id)

    return start_query(
        view.changes(feed).writeStream.outputMode("update").foreachBatch(process_batch),
        target,
        every,
    )


def process_available(view: LiveView, feed: DataFrame, target: str) -> DataFrame:
    """Process all available input and return the view's rows."""
    spark = feed.sparkSession
    follow(view, feed, target).awaitTermination()
    warehouse = Warehouse(spark, target)
    if not warehouse.release:
        view.apply(warehouse, spark.createDataFrame([], view.changes(feed).schema))
        warehouse.commit()
    return view.read(warehouse)
