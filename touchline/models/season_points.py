"""Forecast a team's points per match for the rest of the season from its opening matches."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from touchline.functions.arithmetic import clamp
from touchline.operators.ordering import top_n_per_group, prepend_group_hash
from touchline.operators.skew import join_on
from touchline.operators.staging import WIN_POINTS
from touchline.sources.scratch import checkpointed

OPENING_MATCHES = 5
MIN_SEASON_MATCHES = 10


def build_season_features(sides: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute ``early_ppm``, ``later_ppm`` and opening-match ``features`` for teams with enough matches."""
    team_key = [*group_columns, "team"]
    metrics = ["points", "goals_for", "goals_against"]
    hashed, group_key = prepend_group_hash(sides, team_key)
    opening_matches = top_n_per_group(
        hashed, group_key, ["match_date", *metrics], OPENING_MATCHES, "number"
    )
    early_stats = opening_matches.groupBy(*group_key).agg(
        F.sum("points").alias("early_points"),
        array_to_vector(array(*map(avg, metrics))).alias("features"),
    )
    season_totals = sides.groupBy(*team_key).agg(
        count("*").alias("matches"), F.sum("points").alias("points")
    )
    early_ppm = col("early_points") / OPENING_MATCHES
    later_ppm = (col("points") - col("early_points")) / (
        col("matches") - OPENING_MATCHES
    )
    samples = join_on(
        early_stats,
        season_totals.filter(col("matches") >= MIN_SEASON_MATCHES),
        team_key,
    )
    return samples.select(
        *team_key,
        early_ppm.alias("early_ppm"),
        later_ppm.alias("later_ppm"),
        "features"
    )


def fit(samples: DataFrame) -> LinearRegressionModel | None:
    """Fit a linear regression of ``later_ppm`` on early points and goals; return ``None`` for empty input."""
    samples = checkpointed(samples.select("features", "later_ppm"))
    if samples.isEmpty():
        return None
    return LinearRegression(labelCol="later_ppm", regParam=1e-3, solver="normal").fit(
        samples
    )


def forecast(model: LinearRegressionModel | None, samples: DataFrame) -> DataFrame:
    """Replace each sample's features with ``forecast_ppm``; return no rows if ``model`` is ``None``."""
    predictions = (
        model.transform(samples)
        if model
        else samples.limit(0).withColumn("prediction", lit(0.0))
    )
    clamped_ppm = clamp("prediction", 0, WIN_POINTS)
    return predictions.withColumn("forecast_ppm", clamped_ppm).drop(
        "features", "prediction"
    )
