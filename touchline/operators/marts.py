"""The three marts: league standings, team scoring and recent form.

Each takes sides (see ``staging.team_matches``) and the grouping columns ``by`` that identify a league table,
such as ``("season", "league")``. Rankings sort null metrics first and break ties by team name.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_first,
    length,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from touchline.concurrency import map_concurrently
from touchline.functions.arithmetic import rounded_ratio
from touchline.functions.calendar import run_timestamp
from touchline.operators.ordering import (
    top_n_per_group,
    prepend_group_hash,
    with_row_numbers,
)
from touchline.operators.skew import join_on
from touchline.operators.staging import WIN_POINTS, at_home

LEAGUE_KEY = ("league",)

FORM_LENGTH = 5
HIGH_SCORING_GOALS = 3
MIN_MATCHES_FOR_AVERAGE = 5

# Maps each standings total to its source column in the sides.
STANDINGS_SUMS = {
    "wins": "win",
    "draws": "draw",
    "losses": "loss",
    "points": "points",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "goal_difference": "goal_diff",
}
STANDINGS_METRICS = ("matches_played", *STANDINGS_SUMS)
FORM_SUMS = ("points", "goals_for", "goals_against", "goal_diff")


class Marts(NamedTuple):
    """The three marts built from the same set of matches."""

    league_standings: DataFrame
    top_scorers: DataFrame
    team_form: DataFrame


def ranking_order(*metrics: Column | str) -> list[Column]:
    """Return the sort order for a ranking: ``metrics`` descending with nulls first, then team name."""
    return [*map(desc_nulls_first, metrics), asc_nulls_last("team")]


def standings_order() -> list[Column]:
    """Return the sort order for a league table."""
    return ranking_order("points", "goal_difference", "goals_for")


def _standings_aggregates() -> list[Column]:
    totals = (F.sum(source).alias(name) for name, source in STANDINGS_SUMS.items())
    return [count("*").alias("matches_played"), *totals]


def standings_totals(sides: DataFrame, by: Sequence[str] = LEAGUE_KEY) -> DataFrame:
    """Aggregate standings totals per team. A goal total is null when all of its input values are null."""
    return sides.groupBy(*by, "team").agg(*_standings_aggregates())


def rank_standings(totals: DataFrame, by: Sequence[str] = LEAGUE_KEY) -> DataFrame:
    """Add ``rank``, ordered by points, goal difference and goals scored, with no tied ranks."""
    return with_row_numbers(totals, by, rank=standings_order())


def league_standings(
    sides: DataFrame, by: Sequence[str] = LEAGUE_KEY, as_of: dt.datetime | None = None
) -> DataFrame:
    """Build the league standings mart."""
    return rank_standings(standings_totals(sides, by), by).withColumn(
        "calculated_at", run_timestamp(as_of)
    )


def top_teams(sides: DataFrame, n: int, by: Sequence[str] = LEAGUE_KEY) -> DataFrame:
    """Return the top ``n`` teams of each league table without ranking the rest."""
    leaders = top_n_per_group(
        standings_totals(sides, by), by, standings_order(), n, "rank"
    )
    return leaders.withColumn("rank", col("rank").cast("long"))


def _scoring_aggregates(high_scoring_goals: int = HIGH_SCORING_GOALS) -> list[Column]:
    goals = col("goals_for")
    return [
        F.sum(goals).alias("total_goals"),
        count(goals).alias("scored_matches"),
        F.sum(when(at_home(), goals)).alias("home_goals"),
        F.sum(when(~at_home(), goals)).alias("away_goals"),
        F.max(goals).alias("max_goals_in_match"),
        count_if(goals >= high_scoring_goals).alias("high_scoring_matches"),
    ]


def goal_stats(
    sides: DataFrame,
    by: Sequence[str] = LEAGUE_KEY,
    high_scoring_goals: int = HIGH_SCORING_GOALS,
) -> DataFrame:
    """Aggregate scoring metrics per team. Null scores count in ``matches_played`` but not ``scored_matches``."""
    return sides.groupBy(*by, "team").agg(
        count("*").alias("matches_played"), *_scoring_aggregates(high_scoring_goals)
    )


def _scoring_orders() -> dict[str, list[Column]]:
    avg_goals = try_divide("total_goals", "scored_matches")
    return {
        "league_rank": ranking_order("total_goals", avg_goals),
        "efficiency_rank": ranking_order(avg_goals),
    }


def _goals_per_match() -> Column:
    return rounded_ratio("total_goals", "scored_matches", places=2)


def _scoring_profile(
    ranked: DataFrame, by: Sequence[str], as_of: dt.datetime | None
) -> DataFrame:
    has_min_matches = col("matches_played") >= MIN_MATCHES_FOR_AVERAGE
    return ranked.select(
        *by,
        "team",
        "matches_played",
        "total_goals",
        _goals_per_match().alias("goals_per_match"),
        "home_goals",
        "away_goals",
        rounded_ratio("home_goals", "total_goals", places=1, scale=100).alias(
            "home_goals_pct"
        ),
        rounded_ratio("away_goals", "total_goals", places=1, scale=100).alias(
            "away_goals_pct"
        ),
        "max_goals_in_match",
        "high_scoring_matches",
        "league_rank",
        when(has_min_matches, col("efficiency_rank")).alias("efficiency_rank"),
        run_timestamp(as_of).alias("calculated_at"),
    )


def top_scorers(
    sides: DataFrame, by: Sequence[str] = LEAGUE_KEY, as_of: dt.datetime | None = None
) -> DataFrame:
    """Build the scoring mart, with ``league_rank`` by goals and ``efficiency_rank`` by the unrounded mean.

    Teams below ``MIN_MATCHES_FOR_AVERAGE`` have ``efficiency_rank`` set to null after ranking, leaving gaps.
    """
    return _scoring_profile(
        with_row_numbers(goal_stats(sides, by), by, **_scoring_orders()), by, as_of
    )


def leading_scorers(
    sides: DataFrame, n: int, by: Sequence[str] = LEAGUE_KEY
) -> DataFrame:
    """Return ``goal_stats`` for the top ``n`` teams by ``league_rank`` without ranking the rest."""
    leaders = top_n_per_group(
        goal_stats(sides, by), by, _scoring_orders()["league_rank"], n, "league_rank"
    )
    rank = col("league_rank").cast("long")
    return leaders.withColumns(
        {"league_rank": rank, "goals_per_match": _goals_per_match()}
    )


def last_n_matches(
    sides: DataFrame, by: Sequence[str] = LEAGUE_KEY, n: int = FORM_LENGTH
) -> DataFrame:
    """Return each team's latest ``n`` sides, numbered in ``match_number``. Null dates sort as the most recent."""
    tiebreakers = map(
        asc_nulls_last,
        ("match_id", "venue", "form_result", "goals_for", "goals_against"),
    )
    order = [desc_nulls_first("match_date"), *tiebreakers]
    return top_n_per_group(
        *prepend_group_hash(sides, [*by, "team"]), order, n, "match_number"
    )


def rolling_form(
    recent_matches: DataFrame, by: Sequence[str] = LEAGUE_KEY
) -> DataFrame:
    """For each row of ``last_n_matches``, compute the form string and totals from that match back to the oldest."""
    team_window = Window.partitionBy("group_hash", *by, "team").orderBy("match_number")
    form_window = team_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return recent_matches.select(
        *by,
        "team",
        "match_number",
        "match_date",
        "venue",
        "form_result",
        array_join(collect_list("form_result").over(form_window), "").alias(
            "form_from_here"
        ),
        *(
            F.sum(metric).over(form_window).alias(f"{metric}_from_here")
            for metric in FORM_SUMS
        ),
    )


def complete_form(
    recent_matches: DataFrame, by: Sequence[str] = LEAGUE_KEY, n: int = FORM_LENGTH
) -> DataFrame:
    """Aggregate ``last_n_matches`` to one row per team with all ``n`` matches, listing the latest result first."""
    results = sort_array(collect_list(struct("match_number", "form_result")))[
        "form_result"
    ]
    form = recent_matches.groupBy("group_hash", *by, "team").agg(
        array_join(results, "").alias(f"form_last_{n}"),
        *(F.sum(metric).alias(f"{metric}_last_{n}") for metric in FORM_SUMS),
    )
    points_pct = rounded_ratio(
        f"points_last_{n}", lit(WIN_POINTS * n), places=1, scale=100
    )
    complete = form.filter(length(f"form_last_{n}") == n).drop("group_hash")
    return complete.withColumn("form_percentage", points_pct)


def team_form(
    sides: DataFrame,
    by: Sequence[str] = LEAGUE_KEY,
    as_of: dt.datetime | None = None,
    n: int = FORM_LENGTH,
) -> DataFrame:
    """Build the form mart from each team's last ``n`` results, ranked by points and goal difference."""
    form = complete_form(last_n_matches(sides, by, n), by, n).withColumn(
        "calculated_at", run_timestamp(as_of)
    )
    return with_row_numbers(
        form, by, form_rank=ranking_order(f"points_last_{n}", f"goal_diff_last_{n}")
    )


def build_marts(
    sides: DataFrame, by: Sequence[str] = LEAGUE_KEY, as_of: dt.datetime | None = None
) -> Marts:
    """Build all three marts with the same timestamp. Standings and scoring share a scan and a shuffle."""
    as_of = as_of or dt.datetime.now(dt.UTC)

    def rank_season_totals() -> DataFrame:
        totals = sides.groupBy(*by, "team").agg(
            *_standings_aggregates(), *_scoring_aggregates()
        )
        return with_row_numbers(totals, by, rank=standings_order(), **_scoring_orders())

    builders = [rank_season_totals, lambda: team_form(sides, by, as_of)]
    ranked, form = map_concurrently(sides.sparkSession, lambda build: build(), builders)
    standings = ranked.select(
        *by,
        "team",
        *STANDINGS_METRICS,
        "rank",
        run_timestamp(as_of).alias("calculated_at"),
    )
    return Marts(standings, _scoring_profile(ranked, by, as_of), form)


def join_marts(marts: Marts, by: Sequence[str] = LEAGUE_KEY) -> DataFrame:
    """Left join the scoring and form columns to the standings. Form is null for teams missing from that mart."""
    join_key = [*by, "team"]
    standings_columns = [
        column for column in marts.league_standings.columns if column not in join_key
    ]
    with_scoring = join_on(
        marts.league_standings,
        marts.top_scorers.drop(*standings_columns),
        join_key,
        "left",
    )
    return join_on(
        with_scoring, marts.team_form.drop(*standings_columns), join_key, "left"
    )
