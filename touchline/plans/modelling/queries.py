"""Queries for ratings, forecasts and playing styles."""

import datetime as dt

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import training
from touchline.models import (
    chances,
    elo,
    goals,
    outcomes,
    ratings,
    season_points,
    shots,
    styles,
)
from touchline.operators.staging import FIXTURE_KEY
from touchline.plans.inputs import (
    ARCHIVE_TABLE,
    read_finished_matches,
    read_finished_sides,
)
from touchline.sources.scratch import scratch_folder
from touchline.sources.tables import read_table

# Train/test split for the match models: current-season matches on or after this date are held out.
HOLDOUT_START_DATE = dt.date(2025, 2, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's final and peak Elo ratings over the archive."""
    return elo.elo_ratings(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE),
        read_table(spark, data_dir, "leagues"),
    )


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate this season, adjusted for strength of schedule."""
    return ratings.schedule_adjusted_ratings(read_finished_sides(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each team on the all-time win graph, weighting wins by the defeated team's score."""
    return ratings.win_graph_rank(read_finished_sides(spark, data_dir, ARCHIVE_TABLE))


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five nearest neighbours by playing style across all leagues."""
    return styles.similar_teams(
        styles.team_profiles(read_finished_sides(spark, data_dir))
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into six playing styles and return each team's rate features and cluster."""
    warehouse = training.cluster_styles(
        read_finished_sides(spark, data_dir), scratch_folder(spark, "model")
    )
    return warehouse.read(training.TEAM_STYLES)


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on this season's matches before ``cutoff`` and predict outcome probabilities for the rest."""
    warehouse = training.train_outcome_model(
        read_finished_matches(spark, data_dir), scratch_folder(spark, "model"), cutoff
    )
    return warehouse.read(training.OUTCOME_PREDICTIONS).select(
        *FIXTURE_KEY, *outcomes.PROBABILITY_COLUMNS
    )


def goal_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Fit team strengths on this season's matches before ``cutoff`` and predict expected goals for the rest."""
    warehouse = training.train_goal_model(
        read_finished_matches(spark, data_dir), scratch_folder(spark, "model"), cutoff
    )
    return warehouse.read(training.GOAL_PREDICTIONS).select(
        *FIXTURE_KEY, *goals.FORECAST_COLUMNS
    )


def expected_goals_from_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's goals this season with expected goals from a shot model trained on the archive."""
    warehouse = training.train_shot_model(
        read_finished_sides(spark, data_dir, ARCHIVE_TABLE),
        scratch_folder(spark, "model"),
    )
    model = training.load_model(warehouse, training.SHOT_MODEL, LinearRegressionModel)
    return shots.expected_goals(model, read_finished_sides(spark, data_dir))


def season_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's subsequent points per match from its first five matches, alongside the actuals."""
    train_df = read_finished_sides(spark, data_dir, ARCHIVE_TABLE)
    warehouse = training.train_season_points_model(
        train_df, scratch_folder(spark, "model")
    )
    model = training.load_model(
        warehouse, training.SEASON_POINTS_MODEL, LinearRegressionModel
    )
    return season_points.forecast(
        model,
        season_points.build_season_features(
            read_finished_sides(spark, data_dir), ["league"]
        ),
    )


def season_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the return fixtures to estimate each team's title, top-four and relegation probabilities."""
    return chances.simulate_season_outcomes(read_finished_sides(spark, data_dir))
