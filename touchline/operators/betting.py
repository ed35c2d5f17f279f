"""Compare match results with bookmaker odds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from touchline.functions.arithmetic import sum_or_zero, sums
from touchline.functions.odds import (
    BOOKMAKERS,
    is_valid_odds,
    overround,
    prices,
    probability,
)
from touchline.operators.feed import MATCH_KEY
from touchline.operators.skew import lookup_join
from touchline.operators.staging import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    RESULTS,
    WIN_POINTS,
    by_venue,
)

UPSET_ODDS = 5.0


def luck_table(sides: DataFrame) -> DataFrame:
    """Compare each team's actual and expected points, using the first available odds per finished match."""
    odds = col("odds")
    win_probability = by_venue(probability(odds, HOME_WIN), probability(odds, AWAY_WIN))
    return (
        sides.withColumn("odds", coalesce(*map(prices, BOOKMAKERS)))
        .filter(odds.isNotNull())
        .groupBy("league", "team")
        .agg(
            count("*").alias("matches"),
            *sums("points"),
            F.sum(WIN_POINTS * win_probability + probability(odds, DRAW)).alias(
                "expected_points"
            ),
        )
        .withColumn("luck_ratio", try_divide("points", "expected_points"))
    )


def odds_comparison(matches: DataFrame) -> DataFrame:
    """Compute each bookmaker's overround, Brier score and return on favourites, by league and season."""
    quotes = (
        struct(lit(name).alias("bookmaker"), prices(name).alias("odds"))
        for name in BOOKMAKERS
    )
    odds, result = col("odds"), col("result")
    errors = [
        probability(odds, outcome) - (result == outcome).cast("int")
        for outcome in RESULTS
    ]
    min_odds = least(*(odds[outcome] for outcome in RESULTS))
    favourite = coalesce(
        *(when(odds[outcome] == min_odds, outcome) for outcome in RESULTS)
    )
    return (
        matches.select("league", "season", "result", inline(array(*quotes)))
        .filter(odds.isNotNull())
        .groupBy("league", "season", "bookmaker")
        .agg(
            count("*").alias("matches"),
            avg(overround(odds)).alias("avg_overround"),
            avg(sum(error * error for error in errors)).alias("brier"),
            count_if(result == favourite).alias("favourite_wins"),
            (sum_or_zero(when(result == favourite, min_odds)) / count("*")).alias(
                "favourite_return"
            ),
        )
    )


def find_upset_candidates(raw: DataFrame, threshold: float = UPSET_ODDS) -> DataFrame:
    """Return each match and win outcome (``ftr``) whose lowest odds are at least ``threshold``."""

    def min_valid_odds(outcome: str) -> Column:
        odds_columns = (
            col(f"{bookmaker}{outcome.lower()}") for bookmaker in BOOKMAKERS
        )
        return F.min(
            least(*(when(is_valid_odds(odds), odds) for odds in odds_columns))
        ).alias(outcome)

    per_match = raw.groupBy(*MATCH_KEY).agg(
        min_valid_odds(HOME_WIN), min_valid_odds(AWAY_WIN)
    )
    win_odds = per_match.unpivot(MATCH_KEY, [HOME_WIN, AWAY_WIN], "ftr", "winner_odds")
    return win_odds.filter(col("winner_odds") >= threshold)


def upsets(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the materialised ``results`` (one per match) that appear in ``find_upset_candidates``."""
    home_won = col("ftr") == HOME_WIN
    return lookup_join(candidates, results, [*MATCH_KEY, "ftr"]).select(
        "update_id",
        *MATCH_KEY,
        when(home_won, col("hometeam")).otherwise(col("awayteam")).alias("winner"),
        when(home_won, col("awayteam")).otherwise(col("hometeam")).alias("loser"),
        "winner_odds",
    )
