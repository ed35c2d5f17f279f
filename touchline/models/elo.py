"""Elo ratings over each club's full history.

Dates must be processed in order, so the work is parallelised over disconnected components of the match graph.
A component too large for one task is split into time periods, and ratings carry over from one period to the
next. Within a season it usually decomposes into divisions and regions, and within a week into single fixtures.
Matches on the same date can be processed in any order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, unix_date

from touchline.functions.arithmetic import sums
from touchline.functions.calendar import season_start_year
from touchline.models import rating_tasks
from touchline.operators.graph import (
    OPPONENT_KEY,
    TEAM,
    partition_graph,
    map_graph_partitions,
)
from touchline.operators.history import with_league_details
from touchline.operators.skew import join_on, lookup_join
from touchline.session import hot_key_rows, task_rows
from touchline.sources.scratch import checkpointed, scratch_folder
from touchline.sources.tables import literal_table

START_RATING = 1500.0

# Maximum rating change per match, and the rating difference at which a team is ten times as likely to win.
K_FACTOR = 20.0
SCALE = 400.0

# The finer time unit to fall back to when a graph partition is still oversized.
_NEXT_FINER_UNIT = {"season": "week", "week": "day"}


def elo_ratings(team_matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute each club's final and peak rating within its country, across seasons and divisions.

    All matches on a date use the ratings from before that date.
    """
    dated = team_matches.withColumns(
        {"day": unix_date("match_date"), "season": season_start_year("match_date")}
    )
    pair_totals = dated.groupBy("league_code", "season", "day", "team", "opponent").agg(
        count("*").alias("matches"), F.sum(col("win") + col("draw") / 2).alias("score")
    )
    with_country = (
        with_league_details(pair_totals, leagues)
        .dropna(subset="country")
        .drop("league_code", "tier")
    )
    games = with_country.withColumnRenamed("country", "graph").withColumn(
        "week", (col("day") / 7).cast("int")
    )
    small, oversized = partition_graph(checkpointed(games))
    ratings = _replay(small.withColumn("start", lit(START_RATING)))
    if oversized is not None:
        ratings = ratings.union(
            _replay_in_periods(oversized, ratings.limit(0), "season")
        )
    return ratings.withColumnRenamed("graph", "country")


def _replay(games: DataFrame) -> DataFrame:
    replay = partial(rating_tasks.replay_elo, k=K_FACTOR, scale=SCALE)
    return map_graph_partitions(
        games, replay, "matches bigint, rating double, peak_rating double"
    )


def _replay_in_periods(games: DataFrame, ratings: DataFrame, unit: str) -> DataFrame:
    """Update ``ratings`` by replaying oversized graph partitions in periods aligned to ``unit`` boundaries."""
    spark = games.sparkSession
    period_by_time, oversized_periods = _assign_periods(games, unit)
    period_lookup = literal_table(
        spark, list(period_by_time.items()), f"{unit} int, period int"
    )
    scratch_dir = scratch_folder(spark, "elo-periods")
    with_period = lookup_join(games, period_lookup, [unit])
    with_period.hint("rebalance", "period").write.parquet(
        scratch_dir, partitionBy="period"
    )
    for period in sorted(set(period_by_time.values())):
        period_games = spark.read.schema(games.schema).parquet(
            f"{scratch_dir}/period={period}"
        )
        replay = (
            _replay_single_day
            if period in oversized_periods and unit == "day"
            else partial(_replay_groups, unit=unit)
        )
        ratings = _merge_ratings(ratings, replay(period_games, ratings))
    return ratings


def _assign_periods(games: DataFrame, unit: str) -> tuple[dict[int, int], set[int]]:
    """Map each ``unit`` value to the start of its period, and return the values that alone exceed the limit.

    Consecutive values share a period only while they have too few games to be worth distributing.
    """
    max_rows = min(task_rows(games.sparkSession), hot_key_rows(games.sparkSession))
    # Safe to collect: at most one row per date between 1900 and 2099.
    row_counts = (
        games.groupBy(unit, "graph").count().groupBy(unit).agg(F.max("count")).collect()
    )
    period_by_time = {}
    period = None
    period_rows = max_rows
    for time, num_rows in sorted(row_counts):
        if period_rows + num_rows > max_rows:
            period, period_rows = time, 0
        period_by_time[time], period_rows = period, period_rows + num_rows
    return period_by_time, {
        time for time, num_rows in row_counts if num_rows > max_rows
    }


def _replay_groups(games: DataFrame, ratings: DataFrame, unit: str) -> DataFrame:
    """Compute ratings for the teams active in one period, processing disconnected groups in parallel.

    Groups that are still oversized are replayed in shorter periods, using only their own teams' ratings.
    """
    small, oversized = partition_graph(games.drop("part"))
    updated_ratings = _replay(_with_rating(small, ratings, TEAM, "start"))
    if oversized is None:
        return updated_ratings
    group_ratings = join_on(
        ratings, oversized.select(*TEAM).distinct(), TEAM, "left_semi", null_safe=False
    )
    initial_ratings = checkpointed(
        group_ratings.withColumn("matches", lit(0).cast("long"))
    )
    return updated_ratings.union(
        _replay_in_periods(oversized, initial_ratings, _NEXT_FINER_UNIT[unit])
    )


def _replay_single_day(games: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = _with_rating(
        _with_rating(games, ratings, TEAM, "start"),
        ratings,
        OPPONENT_KEY,
        "opponent_start",
    )
    expected_score = 1 / (
        1 + F.pow(10.0, (col("opponent_start") - col("start")) / SCALE)
    )
    rating = F.max("start") + F.sum(
        K_FACTOR * (col("score") - col("matches") * expected_score)
    )
    return rated.groupBy(*TEAM).agg(
        *sums("matches"), rating.alias("rating"), rating.alias("peak_rating")
    )


def _with_rating(
    games: DataFrame, ratings: DataFrame, key: list[str], name: str
) -> DataFrame:
    rating_lookup = ratings.select(*TEAM, "rating").toDF(*key, name)
    return lookup_join(games, rating_lookup, key, "left").fillna(START_RATING, [name])


def _merge_ratings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    combined = earlier.withColumn("is_later", lit(False)).union(
        later.withColumn("is_later", lit(True))
    )
    latest = max_by("rating", "is_later").alias("rating")
    peak = F.max("peak_rating").alias("peak_rating")
    return checkpointed(combined.groupBy(*TEAM).agg(*sums("matches"), latest, peak))
