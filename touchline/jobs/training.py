"""Train models and publish them, with their evaluation reports, for later inference."""

import datetime as dt
import logging
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.models import goals, outcomes, season_points, shots, styles
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)

OUTCOME_MODEL = "outcome_model"
OUTCOME_PREDICTIONS = "outcome_predictions"
OUTCOME_REPORT = "outcome_report"
GOAL_MEANS = "goal_means"
GOAL_STRENGTHS = "team_strengths"
GOAL_PREDICTIONS = "goal_predictions"
GOAL_REPORT = "goal_report"
SHOT_MODEL = "shot_model"
SEASON_POINTS_MODEL = "season_points_model"
TEAM_STYLES = "team_styles"
STYLE_CENTRES = "style_centres"


def save_model(warehouse: Warehouse, name: str, model: Model | None) -> None:
    """Save a model to be published by the next commit. ``None`` records that there was no training data."""
    model_dir = f"models/{name}/{warehouse.new_folder_name()}" if model else None
    if model:
        model.save(f"{warehouse.root}/{model_dir}")
    warehouse.labels[name] = model_dir


def load_model(
    warehouse: Warehouse, name: str, model_class: type[Fitted]
) -> Fitted | None:
    """Load a model saved by ``save_model``."""
    model_dir = warehouse.labels[name]
    return model_class.load(f"{warehouse.root}/{model_dir}") if model_dir else None


def train_outcome_model(
    matches_df: DataFrame, target_path: str, cutoff: dt.date
) -> Warehouse:
    """Fit on finished matches before ``cutoff``; publish the model, holdout predictions and their loss."""
    warehouse = Warehouse(matches_df.sparkSession, target_path)
    fixtures_df = outcomes.fixtures_with_form(matches_df)
    is_train = col("match_date") < cutoff
    save_model(warehouse, OUTCOME_MODEL, outcomes.fit(fixtures_df.filter(is_train)))
    model = load_model(warehouse, OUTCOME_MODEL, LogisticRegressionModel)
    warehouse.replace(
        OUTCOME_PREDICTIONS, outcomes.predict(model, fixtures_df.filter(~is_train))
    )
    report_df = outcomes.evaluate(
        fixtures_df.filter(is_train), warehouse.read(OUTCOME_PREDICTIONS)
    )
    return _publish_with_report(warehouse, OUTCOME_REPORT, report_df)


def train_goal_model(
    matches_df: DataFrame, target_path: str, cutoff: dt.date
) -> Warehouse:
    """Fit on finished matches before ``cutoff``; publish team strengths, holdout predictions and error."""
    warehouse = Warehouse(matches_df.sparkSession, target_path)
    is_train = col("match_date") < cutoff
    fitted_model = goals.fit(matches_df.filter(is_train))
    warehouse.replace(GOAL_STRENGTHS, fitted_model.strengths)
    warehouse.labels[GOAL_MEANS] = [fitted_model.home_mean, fitted_model.away_mean]
    model = load_goal_model(warehouse)
    warehouse.replace(
        GOAL_PREDICTIONS,
        goals.predict(
            model, goals.aggregate_fixture_goals(matches_df.filter(~is_train))
        ),
    )
    return _publish_with_report(
        warehouse, GOAL_REPORT, goals.evaluate(model, warehouse.read(GOAL_PREDICTIONS))
    )


def load_goal_model(warehouse: Warehouse) -> goals.GoalModel:
    """Load the model published by ``train_goal_model``."""
    return goals.GoalModel(
        *warehouse.labels[GOAL_MEANS], warehouse.read(GOAL_STRENGTHS)
    )


def train_shot_model(team_matches_df: DataFrame, target_path: str) -> Warehouse:
    """Fit the expected-goals model on per-team rows of finished matches and publish it."""
    warehouse = Warehouse(team_matches_df.sparkSession, target_path)
    save_model(warehouse, SHOT_MODEL, shots.fit(team_matches_df))
    warehouse.commit()
    return warehouse


def train_season_points_model(
    team_matches_df: DataFrame, target_path: str
) -> Warehouse:
    """Fit the season points model on per-team rows of finished, archived matches and publish it."""
    warehouse = Warehouse(team_matches_df.sparkSession, target_path)
    features_df = season_points.build_season_features(
        team_matches_df, ["season", "league"]
    )
    save_model(warehouse, SEASON_POINTS_MODEL, season_points.fit(features_df))
    warehouse.commit()
    return warehouse


def cluster_styles(team_matches_df: DataFrame, target_path: str) -> Warehouse:
    """Cluster teams by playing style and publish the cluster assignments and centroids."""
    assignments_df, centroids_df = styles.style_clusters(
        styles.team_profiles(team_matches_df)
    )
    return Warehouse(team_matches_df.sparkSession, target_path).publish(
        {TEAM_STYLES: assignments_df, STYLE_CENTRES: centroids_df}
    )


def _publish_with_report(
    warehouse: Warehouse, name: str, report_df: DataFrame
) -> Warehouse:
    warehouse.publish({name: report_df})
    log.info("%s: %s", name, warehouse.read(name).first().asDict())
    return warehouse
