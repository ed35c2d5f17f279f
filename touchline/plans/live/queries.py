"""Queries that stream the full result feed through a live view and return its published output."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.inputs import CURRENT_TABLE
from touchline.sources.scratch import scratch_folder
from touchline.sources.tables import read_table, table_path
from touchline.streaming import monitoring, results
from touchline.streaming.runner import LiveView, process_available, read_feed


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deduplicated updates from the staging and quarantine tables."""
    return _materialize_view(spark, data_dir, monitoring.StagedUpdates())


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings based on the currently valid results."""
    return _materialize_view(spark, data_dir, results.Standings())


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over its last five currently valid results."""
    return _materialize_view(spark, data_dir, results.TeamForm())


def stream_goals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's weekly goals based on the currently valid results."""
    return _materialize_view(spark, data_dir, results.GoalsTrend())


def stream_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently valid wins that were unlikely according to the current snapshot's odds."""
    return _materialize_view(
        spark, data_dir, results.Upsets(read_table(spark, data_dir, CURRENT_TABLE))
    )


def stream_overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled fixtures that received no further update for five days."""
    return _materialize_view(spark, data_dir, monitoring.OverdueResults())


def stream_matchday_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each league's feed updates into match days."""
    return _materialize_view(spark, data_dir, monitoring.MatchdaySessions())


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed volume, latency and redeliveries by league and day."""
    return _materialize_view(spark, data_dir, monitoring.FeedLateness())


def _materialize_view(spark: SparkSession, data_dir: str, view: LiveView) -> DataFrame:
    return process_available(
        view,
        read_feed(spark, table_path(data_dir, "result_feed")),
        scratch_folder(spark, "live"),
    )
