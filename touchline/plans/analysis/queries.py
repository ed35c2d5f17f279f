"""Analytical queries on the current season and the historical archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.archive import SKETCH_TABLE, publish_season_sketches
from touchline.operators import (
    betting,
    feed,
    graph,
    history,
    marts,
    mending,
    renames,
    sketches,
)
from touchline.operators.staging import stage_matches, team_matches
from touchline.plans.inputs import (
    ARCHIVE_TABLE,
    CURRENT_TABLE,
    read_all_sides,
    read_finished_matches,
    read_finished_sides,
)
from touchline.sources.scratch import scratch_folder
from touchline.sources.tables import read_table

NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def home_away_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate home and away standings for each league."""
    group_cols = ["league", "venue"]
    return marts.rank_standings(
        marts.standings_totals(read_all_sides(spark, data_dir), group_cols), group_cols
    )


def luck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual points with the expected points implied by bookmaker odds."""
    return betting.luck_table(read_finished_sides(spark, data_dir))


def competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of teams that play one another within each league."""
    return graph.competition_groups(read_all_sides(spark, data_dir))


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings for each competition group, labelled by its first team."""
    return graph.group_standings(read_all_sides(spark, data_dir))


def mended_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings after fixing misspelled names and dropping duplicate or unidentifiable rows."""
    matches = mending.clean_matches(read_table(spark, data_dir, CURRENT_TABLE))
    return marts.rank_standings(marts.standings_totals(team_matches(matches)))


def standings_as_published(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = NEW_YEAR
) -> DataFrame:
    """Return point-in-time league standings from the feed, to reproduce what readers saw at ``as_of``."""
    results = feed.results_as_of(read_table(spark, data_dir, "result_feed"), as_of)
    return marts.rank_standings(
        marts.standings_totals(team_matches(stage_matches(results)))
    )


def pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form and rest time going into every archived match day."""
    return history.pre_match_form(read_finished_sides(spark, data_dir, ARCHIVE_TABLE))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current streaks in the archive."""
    return history.team_streaks(read_finished_sides(spark, data_dir, ARCHIVE_TABLE))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for every pair of teams that have played each other."""
    return history.head_to_head_records(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE)
    )


def club_honours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's archived seasons and titles, aggregated across name changes."""
    return renames.club_honours(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE), _leagues(spark, data_dir)
    )


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every promotion and relegation, with the team's performance before and after."""
    return history.division_moves(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE), _leagues(spark, data_dir)
    )


def goals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and home advantage by country, league and season, with subtotals."""
    return history.goals_rollup(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE), _leagues(spark, data_dir)
    )


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's scorelines by descending frequency."""
    return history.scoreline_distribution(
        read_finished_matches(spark, data_dir, ARCHIVE_TABLE)
    )


def fixture_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by each team's match load over the previous two weeks."""
    return history.fixture_congestion(
        read_finished_matches(spark, data_dir, ARCHIVE_TABLE)
    )


def odds_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's margin and accuracy by league and season."""
    return betting.odds_comparison(
        read_finished_matches(spark, data_dir, ARCHIVE_TABLE)
    )


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct team and pairing counts per season and overall from stored sketches."""
    warehouse = publish_season_sketches(
        read_table(spark, data_dir, ARCHIVE_TABLE), scratch_folder(spark, "sketches")
    )
    return sketches.distinct_estimates(warehouse.read(SKETCH_TABLE))


def approx_points_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of points per match across all leagues, per season and overall."""
    return sketches.points_per_match_quartiles(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE)
    )


def _leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leagues")
