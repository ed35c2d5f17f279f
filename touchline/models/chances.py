"""Monte Carlo estimates of each team's title, qualification and relegation probabilities.

Each match is seeded from its league and team names, so a team can be simulated independently of its opponents.
Leagues are partitioned into blocks of teams, and tasks emit only each block's top and bottom teams per trial.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sign,
    struct,
    when,
    xxhash64,
)

from touchline.functions.arithmetic import sum_or_zero, sums
from touchline.models.chance_tasks import ZONE_CANDIDATES_SCHEMA, play_out
from touchline.operators.marts import ranking_order
from touchline.operators.ordering import top_n_per_group, with_row_numbers
from touchline.operators.reports import QUALIFYING_PLACES, RELEGATION_PLACES
from touchline.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    with_group_totals,
)
from touchline.operators.staging import DRAW_POINTS, TEAM, WIN_POINTS, at_home
from touchline.session import shuffle_partition_count
from touchline.sources.scratch import checkpointed

ZONES = ("p_title", "p_top_four", "p_relegation")

_OUTCOMES = ("win", "draw", "loss")

# A team's tiebreak rank serves as its surrogate key within the league.
_PLACE_KEY = ["league", "place"]


def simulate_season_outcomes(
    team_matches: DataFrame, trials: int = 2000, block_teams: int = 512
) -> DataFrame:
    """Simulate the remaining return fixtures, given one row per team per completed match.

    An outcome's weight is one plus its count in the host's home matches and the visitor's away matches.
    ``expected_points`` is exact. The probabilities are deterministic, with a standard error of at most
    ``0.5 / sqrt(trials)``. Ties on points are broken by current goal difference, goals scored, then name.
    """
    venue_filters = {"host": at_home(), "visitor": ~at_home()}
    outcome_counts = (
        sum_or_zero(when(at_venue, col(outcome))).alias(f"{role}_{outcome}")
        for role, at_venue in venue_filters.items()
        for outcome in _OUTCOMES
    )
    aggregates = (
        count("*").alias("played"),
        *sums("points", "goal_diff", "goals_for"),
        *outcome_counts,
    )
    totals = team_matches.groupBy(*TEAM).agg(*aggregates)
    ranked = with_row_numbers(
        totals, ["league"], place=ranking_order("goal_diff", "goals_for")
    )
    teams = checkpointed(
        with_group_totals(
            ranked, ["league"], count("*").alias("teams"), null_safe=False
        )
    )
    remaining = _explode_sides(checkpointed(_remaining_matches(team_matches, teams)))
    teams = teams.select(*TEAM, "place", "points", "teams")

    expected_gain = WIN_POINTS * col("p_win") + DRAW_POINTS * col("p_draw")
    forecast = remaining.groupBy(*_PLACE_KEY).agg(
        count("*").alias("matches_due"), F.sum(expected_gain).alias("gain")
    )
    zone_aggs = (
        sum_or_zero(when(col("zone") == zone, col("trials"))) / trials for zone in ZONES
    )
    probabilities = (
        _zone_counts(teams, remaining, trials, block_teams)
        .groupBy(*_PLACE_KEY)
        .agg(*zone_aggs)
    )
    return (
        teams.join(forecast, _PLACE_KEY, "left")
        .join(probabilities.toDF(*_PLACE_KEY, *ZONES), _PLACE_KEY, "left")
        .fillna(0)
        .withColumn("expected_points", col("points") + col("gain"))
        .select(*TEAM, "points", "matches_due", "expected_points", *ZONES)
    )


def _remaining_matches(team_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per remaining match, with its ``seed`` and each team's place and home or away record."""
    first = least("team", "opponent")
    second = greatest("team", "opponent")
    pairs = team_matches.filter(at_home()).groupBy(
        "league", first.alias("first"), second.alias("second")
    )
    first_is_host = col("team") == first
    venues = pairs.agg(
        bool_or(first_is_host).alias("at_first"),
        bool_or(~first_is_host).alias("at_second"),
    )
    host = expr("IF(at_first, second, first)")
    visitor = expr("IF(at_first, first, second)")
    incomplete_pairs = venues.filter("at_first != at_second")
    remaining = incomplete_pairs.select(
        "league", host.alias("host"), visitor.alias("visitor")
    )
    seed = xxhash64("league", least("host", "visitor"), greatest("host", "visitor"))
    # Matches played is an upper bound on a team's remaining matches.
    hot_keys = find_hot_keys(teams, TEAM, weight="played")
    for role in ("host", "visitor"):
        join_key = ("league", role)
        outcome_columns = (f"{role}_{outcome}" for outcome in _OUTCOMES)
        lookup = teams.withColumnsRenamed({"team": role, "place": f"{role}_place"})
        lookup = lookup.select(*join_key, f"{role}_place", *outcome_columns)
        remaining = salted_join(
            remaining,
            lookup,
            join_key,
            hot=replace(hot_keys, columns=join_key),
            null_safe=False,
        )
    return remaining.withColumn("seed", seed).drop("host", "visitor")


def _explode_sides(remaining: DataFrame) -> DataFrame:
    """Explode each remaining match into one row per team, with that team's outcome probabilities."""

    def build_side(role: str, opponent_role: str) -> Column:
        weights = {
            outcome: 1 + col(f"{role}_{outcome}") + col(f"{opponent_role}_{opposite}")
            for outcome, opposite in zip(_OUTCOMES, reversed(_OUTCOMES), strict=True)
        }
        probabilities = (
            (weight / sum(weights.values())).alias(f"p_{name}")
            for name, weight in weights.items()
        )
        place = col(f"{role}_place").alias("place")
        return struct(place, lit(role == "host").alias("at_home"), *probabilities)

    return remaining.select(
        "league",
        "seed",
        inline(array(build_side("host", "visitor"), build_side("visitor", "host"))),
    )


def _zone_counts(
    teams: DataFrame, remaining: DataFrame, trials: int, block_teams: int
) -> DataFrame:
    """Return rows whose ``trials``, summed by ``league``, ``place`` and ``zone``, count a team's zone finishes."""
    # A negative size counts from the bottom. In a small league the top places take precedence.
    num_relegated = least(
        greatest(col("teams") - QUALIFYING_PLACES, lit(0)), lit(RELEGATION_PLACES)
    )
    zone_sizes = map_from_arrays(
        lit(list(ZONES)), array(lit(1), lit(QUALIFYING_PLACES), -num_relegated)
    )
    combined = teams.drop("team").unionByName(
        remaining.drop("p_draw"), allowMissingColumns=True
    )
    blocks = combined.withColumn("block", ceil(col("place") / block_teams))
    partitioned = blocks.repartition(
        shuffle_partition_count(teams.sparkSession), "league", "block"
    )
    ordered = partitioned.sortWithinPartitions(
        "league", "block", "place", asc_nulls_first("seed")
    ).withColumns(
        {
            "zones": when(col("seed").isNull(), zone_sizes),
            "is_whole": col("teams") <= block_teams,
        }
    )
    simulate = partial(play_out, trials, (WIN_POINTS, DRAW_POINTS))
    results = checkpointed(ordered.mapInArrow(simulate, ZONE_CANDIDATES_SCHEMA))

    league_sizes = (
        teams.filter(col("teams") > block_teams).select("league", "teams").distinct()
    )
    candidates = lookup_join(results.dropna(subset="trial"), league_sizes, ["league"])
    candidates = candidates.withColumn("size", zone_sizes[col("zone")])
    order = [-sign("size") * col("points"), sign("size") * col("place")]
    max_zone_size = max(QUALIFYING_PLACES, RELEGATION_PLACES)
    ranked = top_n_per_group(
        candidates, ["league", "zone", "trial"], order, max_zone_size, "finish"
    )
    zone_finishes = ranked.filter("finish <= abs(size)")
    return results.filter("trial IS NULL").unionByName(
        zone_finishes.select(*results.columns)
    )
