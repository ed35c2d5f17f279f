"""Trigger the daily job whenever a run's downloads are complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.jobs.refresh import catch_up
from touchline.sources.landing import distinct_runs, stream_complete_runs
from touchline.streaming.runner import start_query


def refresh_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    leagues: DataFrame | None = None,
    environment: str = "prod",
    every: str | None = None,
) -> StreamingQuery:
    """Watch a landing folder and publish the latest valid run. Superseded runs are never read."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        catch_up(
            spark, landing_dir, target, distinct_runs(batch_df), leagues, environment
        )

    return start_query(
        stream_complete_runs(spark, landing_dir).writeStream.foreachBatch(
            process_batch
        ),
        target,
        every,
    )
