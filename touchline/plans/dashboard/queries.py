"""Dashboard queries, computed per league or per logged page view."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import map_concurrently
from touchline.jobs.dashboard import Dashboard
from touchline.operators import marts, page_views, reports
from touchline.operators.staging import team_matches
from touchline.plans.inputs import CURRENT_TABLE, read_all_sides, read_dashboard_matches
from touchline.sources.scratch import checkpointed, scratch_folder
from touchline.sources.tables import read_table, table_path
from touchline.sources.warehouse import Warehouse


def selection_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sidebar's ordered league and team options, with the default selections."""
    return reports.selection_lists(read_all_sides(spark, data_dir))


def kpis_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page view's KPIs from the raw matches."""
    return page_views.kpis_from_matches(
        _requests(spark, data_dir), read_dashboard_matches(spark, data_dir)
    )


def kpis_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page view's KPIs using only team-level aggregates."""
    return page_views.kpis_from_marts(
        _requests(spark, data_dir), marts.goal_stats(read_all_sides(spark, data_dir))
    )


def standings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams in the first three leagues of each page view."""
    leaders = marts.top_teams(read_all_sides(spark, data_dir), page_views.PREVIEW_TEAMS)
    return page_views.standings_preview(_requests(spark, data_dir), leaders)


def table_zones(
    spark: SparkSession, data_dir: str, leagues: reports.Selection = None
) -> DataFrame:
    """Return standings with each team's qualification or relegation zone, reading only the visible leagues."""
    visible_sides = reports.filter_visible_leagues(
        read_all_sides(spark, data_dir), leagues
    )
    return reports.table_zones(marts.league_standings(visible_sides), leagues)


def points_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper points quartiles for each league."""
    return reports.points_quartiles(
        marts.standings_totals(read_all_sides(spark, data_dir))
    )


def points_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each team by points into its league's top quartile, bottom quartile or middle band."""
    points = marts.standings_totals(read_all_sides(spark, data_dir)).select(
        "league", "team", "points"
    )
    return reports.points_bands(checkpointed(points))


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's 15 highest-scoring teams for the scorers page."""
    return reports.top_scoring_teams(_leading_scorers(spark, data_dir))


def venue_goal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home/away goal split for each league's 15 highest-scoring teams."""
    return reports.venue_goal_split(_leading_scorers(spark, data_dir))


def goals_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly goals per match for each page view."""
    return page_views.goals_trend(
        _requests(spark, data_dir), read_dashboard_matches(spark, data_dir), "week"
    )


def goals_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly goals per match for each page view."""
    return page_views.goals_trend(
        _requests(spark, data_dir), read_dashboard_matches(spark, data_dir), "month"
    )


def home_away_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average home and away goals for each league."""
    return reports.home_away_by_league(read_dashboard_matches(spark, data_dir))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by team name across all leagues."""
    return reports.team_stats(read_all_sides(spark, data_dir))


def team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page view's two teams on five rate metrics."""
    return page_views.team_comparison(
        _requests(spark, data_dir), read_all_sides(spark, data_dir)
    )


def team_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of each page view's first team."""
    return page_views.team_fixtures(
        _requests(spark, data_dir),
        team_matches(read_dashboard_matches(spark, data_dir)),
    )


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent matches in each page view's leagues."""
    return page_views.recent_matches(
        _requests(spark, data_dir), read_dashboard_matches(spark, data_dir)
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")


def _leading_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.leading_scorers(
        read_all_sides(spark, data_dir), reports.TOP_SCORING_TEAMS
    )
