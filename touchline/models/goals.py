"""A Poisson model of goals (Maher, "Modelling association football scores", 1982).

A team's expected goals are the product of the venue mean, its attack factor and its opponent's defence factor.
Both factors are 1 for an average team, and a lower ``defence`` is better.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    var_pop,
    when,
)

from touchline.functions.arithmetic import sums
from touchline.models import rating_tasks
from touchline.operators.graph import (
    OPPONENT_KEY,
    TEAM,
    partition_graph,
    map_graph_partitions,
    with_opponent_sum,
)
from touchline.operators.history import with_team_metrics
from touchline.operators.skew import find_hot_keys
from touchline.operators.staging import FIXTURE_KEY, at_home, team_matches
from touchline.sources.scratch import checkpointed

# Pseudocount added to both observed and expected goals to shrink each factor towards 1.
PRIOR_GOALS = 12.0

# Attack and defence updates alternate until no attack factor's relative change exceeds this tolerance.
TOLERANCE = 1e-4

FORECAST_COLUMNS = ("home_forecast", "away_forecast")


@dataclass(frozen=True)
class GoalModel:
    """Mean goals by venue, and ``attack`` and ``defence`` by ``league`` and ``team``."""

    home_mean: float | None
    away_mean: float | None
    strengths: DataFrame


def fit(matches: DataFrame, tolerance: float = TOLERANCE) -> GoalModel:
    """Fit the model to completed matches. The means are ``None`` if the input is empty."""
    pairs = team_matches(matches).groupBy(
        col("league").alias("graph"), "team", "opponent"
    )
    edges = checkpointed(
        pairs.agg(
            count_if(at_home()).alias("hosted"),
            count_if(~at_home()).alias("visited"),
            F.sum(when(at_home(), col("goals_for"))).alias("home_goals"),
            *sums("goals_for", "goals_against"),
        )
    )
    home_goals = F.sum("home_goals")
    num_matches = F.sum("hosted")
    home_mean, away_mean = edges.agg(
        home_goals / num_matches, (F.sum("goals_for") - home_goals) / num_matches
    ).first()
    # Baseline goals scored and conceded over an edge's matches, assuming both teams are average.
    baseline_for = col("hosted") * (home_mean or 0.0) + col("visited") * (
        away_mean or 0.0
    )
    baseline_against = col("hosted") * (away_mean or 0.0) + col("visited") * (
        home_mean or 0.0
    )
    with_baselines = edges.withColumns(
        {"usual_for": baseline_for, "usual_against": baseline_against}
    )
    small, oversized = partition_graph(
        with_baselines.drop("hosted", "visited", "home_goals")
    )
    solve = partial(
        rating_tasks.solve_strengths, prior=PRIOR_GOALS, tolerance=tolerance
    )
    strengths = map_graph_partitions(small, solve, "attack double, defence double")
    if oversized is not None:
        strengths = strengths.union(_solve_by_joins(oversized, tolerance))
    return GoalModel(
        home_mean, away_mean, strengths.withColumnRenamed("graph", "league")
    )


def _solve_by_joins(edges: DataFrame, tolerance: float) -> DataFrame:
    totals = checkpointed(edges.groupBy(*TEAM).agg(*sums("goals_for", "goals_against")))
    teams = totals.withColumn("attack", lit(1.0))
    hot_keys = find_hot_keys(edges, OPPONENT_KEY)
    expected_goals = col("opponent_sum")
    new_attack = _smoothed_goal_ratio(col("goals_for"), expected_goals)
    while True:
        teams = with_opponent_sum(teams, edges, "usual_against", "attack", hot_keys)
        teams = teams.withColumn(
            "defence", _smoothed_goal_ratio(col("goals_against"), expected_goals)
        )
        teams = with_opponent_sum(teams, edges, "usual_for", "defence", hot_keys)
        converged = teams.filter(
            F.abs(new_attack - col("attack")) > tolerance * new_attack
        ).isEmpty()
        teams = teams.withColumn("attack", new_attack)
        if converged:
            return teams.select(*TEAM, "attack", "defence")


def _smoothed_goal_ratio(goals: Column, expected_goals: Column) -> Column:
    return (goals + PRIOR_GOALS) / (expected_goals + PRIOR_GOALS)


def aggregate_fixture_goals(matches: DataFrame) -> DataFrame:
    """Return the match count and the mean and variance of home and away goals for each distinct fixture."""
    goal_stats = (
        agg_func(f"{venue}_goals").alias(f"{venue}_{name}")
        for venue in ("home", "away")
        for name, agg_func in (("goals", avg), ("variance", var_pop))
    )
    return checkpointed(
        matches.groupBy(*FIXTURE_KEY).agg(count("*").alias("matches"), *goal_stats)
    )


def predict(model: GoalModel, fixtures: DataFrame) -> DataFrame:
    """Add expected home and away goals. Unseen teams count as average; an empty model returns no rows."""
    factors = ["home_attack", "home_defence", "away_attack", "away_defence"]
    with_strengths = with_team_metrics(fixtures, model.strengths, ["league"]).fillna(
        1.0, factors
    )
    home_forecast = col("home_attack") * col("away_defence") * lit(model.home_mean)
    away_forecast = col("away_attack") * col("home_defence") * lit(model.away_mean)
    return (
        with_strengths.withColumns(
            dict(zip(FORECAST_COLUMNS, (home_forecast, away_forecast), strict=True))
        )
        .dropna(subset=FORECAST_COLUMNS)
        .drop(*factors)
    )


def evaluate(model: GoalModel, predictions: DataFrame) -> DataFrame:
    """Return the per-side MSE of predictions on ``aggregate_fixture_goals`` and of the venue-mean baseline."""

    def compute_mse(home_forecast: Column, away_forecast: Column) -> Column:
        squared_bias = (col("home_goals") - home_forecast) ** 2 + (
            col("away_goals") - away_forecast
        ) ** 2
        squared_errors = col("matches") * (
            squared_bias + col("home_variance") + col("away_variance")
        )
        return try_divide(F.sum(squared_errors), 2 * F.sum("matches"))

    return predictions.agg(
        *sums("matches"),
        compute_mse(*map(col, FORECAST_COLUMNS)).alias("squared_error"),
        compute_mse(lit(model.home_mean), lit(model.away_mean)).alias(
            "baseline_squared_error"
        ),
    )
