"""Queries that test the marts and audit the raw data."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audits, quality, renames, spelling
from touchline.operators.marts import build_marts
from touchline.operators.staging import stg_matches, team_matches
from touchline.plans.inputs import (
    ARCHIVE_TABLE,
    CURRENT_TABLE,
    read_all_sides,
    read_finished_sides,
)
from touchline.sources.tables import read_table


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each data test declared on the staging view and the marts."""
    staged = stg_matches(read_table(spark, data_dir, CURRENT_TABLE))
    return quality.run_data_tests(
        {"stg_matches": staged, **build_marts(team_matches(staged))._asdict()}
    )


def mart_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that fail the marts' not-null and range tests."""
    return quality.failing_rows(build_marts(read_all_sides(spark, data_dir))._asdict())


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable dates and goal counts that need fixing at the source."""
    return audits.staging_rejects(read_table(spark, data_dir, CURRENT_TABLE))


def duplicate_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate match keys and whether their rows conflict."""
    return audits.duplicate_match_ids(read_table(spark, data_dir, CURRENT_TABLE))


def result_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with internally inconsistent values."""
    return audits.result_consistency(read_table(spark, data_dir, CURRENT_TABLE))


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that differ between the snapshot and the result feed, for review before a merge."""
    updates = read_table(spark, data_dir, "result_feed")
    return audits.feed_disagreements(
        read_table(spark, data_dir, CURRENT_TABLE), updates
    )


def season_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that archived match dates fall within their assigned seasons."""
    return audits.audit_season_dates(read_table(spark, data_dir, ARCHIVE_TABLE))


def fixture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived season contains every fixture exactly once."""
    return audits.fixture_coverage(read_table(spark, data_dir, ARCHIVE_TABLE))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare spelling variants that split a club's record to the canonical name."""
    return spelling.team_name_variants(read_all_sides(spark, data_dir))


def club_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect club renames between seasons, with supporting evidence and each club's current name."""
    return renames.detect_club_renames(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE),
        read_table(spark, data_dir, "leagues"),
    )
