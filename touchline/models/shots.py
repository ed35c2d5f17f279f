"""Estimate expected goals by linear regression on counts of shots on and off target."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, greatest, lit

from touchline.operators.staging import at_home, by_venue
from touchline.sources.scratch import checkpointed

_FEATURE_COLUMNS = ("on_target", "off_target", "at_home")


def _prepare_shot_inputs(sides: DataFrame) -> DataFrame:
    """Filter to sides with non-null, consistent shot counts and add the feature columns."""
    shots = by_venue("hsh", "ash")
    on_target = by_venue("hst", "ast")
    inputs = (on_target, shots - on_target, at_home().cast("int"))
    return sides.filter(on_target.between(0, shots)).withColumns(
        dict(zip(_FEATURE_COLUMNS, inputs, strict=True))
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS).cast("array<double>"))
    )


def fit(sides: DataFrame) -> LinearRegressionModel | None:
    """Fit a linear regression on sides of finished matches; return ``None`` if none has valid shot counts.

    Rows with identical features are first aggregated into one weighted row, which gives the same coefficients.
    """
    grouped = _prepare_shot_inputs(sides).groupBy(*_FEATURE_COLUMNS)
    samples = checkpointed(
        grouped.agg(avg("goals_for").alias("label"), count("*").alias("weight"))
    )
    if samples.isEmpty():
        return None
    return LinearRegression(weightCol="weight", regParam=1e-6, solver="normal").fit(
        _with_features(samples)
    )


def expected_goals(model: LinearRegressionModel | None, sides: DataFrame) -> DataFrame:
    """Sum actual and expected goals per team where shot counts are valid; return no rows without a model."""
    samples = _with_features(_prepare_shot_inputs(sides))
    predictions = (
        model.transform(samples)
        if model
        else samples.limit(0).withColumn("prediction", lit(0.0))
    )
    return predictions.groupBy("league", "team").agg(
        count("*").alias("matches"),
        F.sum("goals_for").alias("goals"),
        F.sum(greatest("prediction", lit(0.0))).alias("expected_goals"),
    )
