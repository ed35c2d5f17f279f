"""Predict home, draw and away probabilities from prior team form using multinomial logistic regression."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
)

from touchline.functions.arithmetic import clamp
from touchline.operators.history import OUTCOME_COUNTS, match_counts, with_team_metrics
from touchline.operators.marts import FORM_LENGTH
from touchline.operators.skew import find_hot_keys
from touchline.operators.staging import FIXTURE_KEY
from touchline.session import shuffle_partition_count
from touchline.sources.scratch import checkpointed
from touchline.sources.tables import literal_table

PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")

# Smooth each team's form with this many pseudo-draws to avoid extreme values on small samples.
PRIOR_MATCHES = 6

# Cap the goal margin: larger values add no signal and may be data entry errors.
MAX_MARGIN = 5

# Lower bound so that no outcome has zero probability.
MIN_PROBABILITY = 1e-6

_FORM_FEATURES = ("margin", "balance", "recent_margin")
_SIGNS = {"home": 1, "away": -1}


def fixtures_with_form(matches: DataFrame) -> DataFrame:
    """Return each distinct fixture with its outcome counts and ``features`` from strictly earlier dates.

    Form is computed within a league, so a normal-sized league is shuffled once and processed in one task.
    Only skewed leagues are reshuffled at each step.
    """
    results = matches.select(*FIXTURE_KEY, "home_goals", "away_goals", "result")
    hot_keys = find_hot_keys(results, ["league"])
    non_skewed, skewed = hot_keys.separate(results)
    by_league = non_skewed.repartition(
        shuffle_partition_count(matches.sparkSession), "league"
    )
    with_form = _add_form_without_join(_aggregate_fixtures(by_league))
    if hot_keys:
        fixtures = checkpointed(_aggregate_fixtures(skewed))
        joined = with_team_metrics(
            fixtures, checkpointed(_daily_form(fixtures)), ["league", "match_date"]
        )
        with_form = with_form.union(joined.select(*with_form.columns))
    features = array(
        *(f"{venue}_{feature}" for venue in _SIGNS for feature in _FORM_FEATURES)
    )
    return checkpointed(
        with_form.select(
            *FIXTURE_KEY, *OUTCOME_COUNTS, array_to_vector(features).alias("features")
        )
    )


def _aggregate_fixtures(matches: DataFrame) -> DataFrame:
    margin = clamp(col("home_goals") - col("away_goals"), -MAX_MARGIN, MAX_MARGIN)
    return matches.groupBy(*FIXTURE_KEY).agg(
        *match_counts(), avg(margin).alias("margin")
    )


def _add_form_without_join(fixtures: DataFrame) -> DataFrame:
    """Add both teams' form, collecting fixtures per team and date to avoid a shuffle join."""
    played = collect_list(
        struct("home_team", "away_team", "sign", *OUTCOME_COUNTS)
    ).alias("played")
    sides = _daily_form(fixtures, played).select(
        "league", "match_date", *_FORM_FEATURES, inline("played")
    )
    feature_aggs = (
        F.max(when(col("sign") == sign, col(feature))).alias(f"{venue}_{feature}")
        for venue, sign in _SIGNS.items()
        for feature in _FORM_FEATURES
    )
    return sides.groupBy(*FIXTURE_KEY, *OUTCOME_COUNTS).agg(*feature_aggs)


def _daily_form(fixtures: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each team's form before each of its match dates, plus ``extra_aggs`` for that date."""
    balance = (col("home_wins") - col("away_wins")) / col("matches")
    sides = fixtures.withColumn("sign", explode(lit([1, -1])))
    team = when(col("sign") == 1, col("home_team")).otherwise(col("away_team"))
    # Aggregate to one row per date, so a team's window size is bounded by the number of dates.
    daily_stats = sides.groupBy("league", "match_date", team.alias("team")).agg(
        avg(col("sign") * col("margin")).alias("margin"),
        avg(col("sign") * balance).alias("balance"),
        *extra_aggs,
    )
    team_window = Window.partitionBy("league", "team").orderBy("match_date")

    def trailing_mean(column: str, frame_start: int) -> Column:
        frame = team_window.rowsBetween(frame_start, -1)
        return coalesce(F.sum(column).over(frame), lit(0.0)) / (
            F.count("*").over(frame) + PRIOR_MATCHES
        )

    return daily_stats.withColumns(
        {
            "margin": trailing_mean("margin", Window.unboundedPreceding),
            "balance": trailing_mean("balance", Window.unboundedPreceding),
            "recent_margin": trailing_mean("margin", -FORM_LENGTH),
        }
    )


def fit(fixtures: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of ``fixtures_with_form``.

    One match per outcome between equal teams is added as a prior, so empty input gives uniform probabilities.
    """
    observed = fixtures.select(
        "features", posexplode(array(*OUTCOME_COUNTS)).alias("label", "weight")
    )
    outcomes = literal_table(
        fixtures.sparkSession, [(0, 1), (1, 1), (2, 1)], "label int, weight bigint"
    )
    prior = outcomes.withColumn(
        "features", array_to_vector(array_repeat(lit(0.0), 2 * len(_FORM_FEATURES)))
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-4, tol=1e-5
    )
    return estimator.fit(observed.filter("weight > 0").unionByName(prior))


def predict(model: LogisticRegressionModel, fixtures: DataFrame) -> DataFrame:
    """Score the output of ``fixtures_with_form``, replacing the features with the three probabilities."""
    raw = vector_to_array(col("probability"))
    smoothed = (
        MIN_PROBABILITY + (1 - 3 * MIN_PROBABILITY) * raw[i]
        for i in range(len(PROBABILITY_COLUMNS))
    )
    prob_columns = (
        prob.alias(name)
        for prob, name in zip(smoothed, PROBABILITY_COLUMNS, strict=True)
    )
    return model.transform(fixtures).select(
        *FIXTURE_KEY, *prob_columns, *OUTCOME_COUNTS
    )


def evaluate(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the match count, ``log_loss`` and a baseline from training class frequencies."""
    counts = [
        (count or 0) + 1 for count in training.agg(*map(F.sum, OUTCOME_COUNTS)).first()
    ]
    observed_counts = list(map(col, OUTCOME_COUNTS))
    matches = F.sum(sum(observed_counts))

    def log_loss(probabilities: Iterable[Column | str]) -> Column:
        return try_divide(
            -F.sum(
                sum(
                    n * log(p)
                    for n, p in zip(observed_counts, probabilities, strict=True)
                )
            ),
            matches,
        )

    return predictions.agg(
        matches.alias("matches"),
        log_loss(PROBABILITY_COLUMNS).alias("log_loss"),
        log_loss(lit(count / sum(counts)) for count in counts).alias(
            "baseline_log_loss"
        ),
    )
