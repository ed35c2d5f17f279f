"""Queries for the current season's staging view and marts."""

from pyspark.sql import DataFrame, SparkSession
from touchline.operators import marts, staging
from touchline.plans.inputs import CURRENT_TABLE, read_all_sides, read_dashboard_matches
from touchline.sources.scratch import scratch_folder
from touchline.sources.tables import read_table, table_path


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw rows by casting types, renaming columns and adding a match key."""
    return staging.stg_matches(read_table(spark, data_dir, CURRENT_TABLE))


def enriched_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows enriched with total goals, month, week and season."""
    match_cols = [
        "league",
        "match_date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
    ]
    return read_dashboard_matches(spark, data_dir).select(
        *match_cols, "total_goals", "month", "week", "season"
    )


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match for downstream analysis."""
    side_cols = ["match_id", "league", "match_date", "venue", "team", "opponent"]
    outcome_cols = [
        "goals_for",
        "goals_against",
        "goal_diff",
        "win",
        "draw",
        "loss",
        "points",
        "form_result",
    ]
    return read_all_sides(spark, data_dir).select(*side_cols, *outcome_cols)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each league."""
    return marts.league_standings(read_all_sides(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's scoring statistics, ranked by goals and by goals per match."""
    return marts.top_scorers(read_all_sides(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over its last five results, ranked within its league."""
    return marts.team_form(read_all_sides(spark, data_dir))


def last_five_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five matches, with rolling form up to and including each one."""
    return marts.rolling_form(marts.last_n_matches(read_all_sides(spark, data_dir)))
