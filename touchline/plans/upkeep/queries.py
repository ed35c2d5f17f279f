"""Queries that run the backfill, season rollover and correction jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.jobs import archive, corrections
from touchline.operators.feed import MATCH_KEY, RAW_SCORE_COLUMNS
from touchline.operators.marts import STANDINGS_METRICS, join_marts
from touchline.plans.inputs import ARCHIVE_TABLE, CURRENT_TABLE
from touchline.sources.scratch import scratch_folder
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse

CLOSING_DATE = dt.date(2025, 7, 31)


def season_rollover(
    spark: SparkSession, data_dir: str, closing_date: dt.date = CLOSING_DATE
) -> DataFrame:
    """Merge the current season into a copy of the archive and report row counts by season and league."""
    target = scratch_folder(spark, "archive")
    archive.import_archive(read_table(spark, data_dir, ARCHIVE_TABLE), target)
    changes = archive.roll_over_season(
        read_table(spark, data_dir, CURRENT_TABLE), target, closing_date
    )
    key_cols = ["season", "league_code"]
    grouped = Warehouse(spark, target).read(archive.ARCHIVE_TABLE).groupBy(*key_cols)
    stats = grouped.agg(
        count("*").alias("n_rows"), F.max("extracted_at").alias("last_extracted_at")
    )
    report = stats.join(changes, key_cols, "left").fillna(0)
    return report.select(
        *key_cols, "n_rows", "inserted_rows", "deleted_rows", "last_extracted_at"
    )


def dedupe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the archive deduplicated to one row per match."""
    warehouse = archive.clean_archive(
        read_table(spark, data_dir, ARCHIVE_TABLE), scratch_folder(spark, "clean")
    )
    return warehouse.read(archive.CLEAN_TABLE)


def merge_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the current season's results, and return the merged table."""
    merged = _apply_corrections(spark, data_dir, with_standings=False).read(
        corrections.RESULTS_TABLE
    )
    return merged.select(*MATCH_KEY, *RAW_SCORE_COLUMNS, "update_id")


def incremental_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standings, merge the feed, and return the standings with the affected leagues recomputed."""
    return _apply_corrections(spark, data_dir, with_standings=True).read(
        corrections.STANDINGS_TABLE
    )


def result_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each result with its validity interval (SCD Type 2)."""
    updates = read_table(spark, data_dir, "result_feed")
    warehouse = corrections.publish_versions(updates, scratch_folder(spark, "versions"))
    return warehouse.read(corrections.VERSIONS_TABLE)


def _apply_corrections(
    spark: SparkSession, data_dir: str, with_standings: bool
) -> Warehouse:
    target = scratch_folder(spark, "results")
    corrections.import_results(
        read_table(spark, data_dir, CURRENT_TABLE), target, with_standings
    )
    return corrections.merge_updates(read_table(spark, data_dir, "result_feed"), target)
