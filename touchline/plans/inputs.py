"""Shared input readers for queries."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.staging import (
    enrich_matches,
    finished_matches,
    stage_matches,
    team_matches,
)
from touchline.sources.tables import read_table

CURRENT_TABLE = "raw_matches"
ARCHIVE_TABLE = "match_archive"


def read_all_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current season as one row per team per match, including incomplete records."""
    return team_matches(stage_matches(read_table(spark, data_dir, CURRENT_TABLE)))


def read_dashboard_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all current-season matches, enriched for the dashboard."""
    return enrich_matches(read_table(spark, data_dir, CURRENT_TABLE))


def read_finished_matches(
    spark: SparkSession, data_dir: str, table: str = CURRENT_TABLE
) -> DataFrame:
    """Read finished matches from the current season or the archive."""
    return finished_matches(read_table(spark, data_dir, table))


def read_finished_sides(
    spark: SparkSession, data_dir: str, table: str = CURRENT_TABLE
) -> DataFrame:
    """Read one row per team per finished match from the current season or the archive."""
    return team_matches(read_finished_matches(spark, data_dir, table))
