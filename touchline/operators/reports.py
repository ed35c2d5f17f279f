"""Build the dashboard's sidebar lists and per-league reports for a league selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, percentile, when

from touchline.functions.arithmetic import ratio_or_zero, sum_or_zero, sums
from touchline.operators.ordering import with_row_numbers
from touchline.operators.skew import salted_join, with_group_totals
from touchline.operators.staging import at_home

# Leagues that are loaded but not listed in the dashboard.
HIDDEN_LEAGUES = ("Championship",)

# Number of entries selected by default in each sidebar list.
DEFAULT_SELECTION_COUNTS = {"league": 3, "team": 2}

QUALIFYING_PLACES = 4
RELEGATION_PLACES = 3
TOP_SCORING_TEAMS = 15

# Display labels for mart columns on the standings and scorers pages.
STANDINGS_LABELS = {
    "rank": "rank",
    "team": "team",
    "matches_played": "mp",
    "wins": "w",
    "draws": "d",
    "losses": "l",
    "goals_for": "gf",
    "goals_against": "ga",
    "goal_difference": "gd",
    "points": "pts",
}
SCORER_LABELS = {
    "league_rank": "rank",
    "team": "team",
    "total_goals": "goals",
    "goals_per_match": "gpg",
    "matches_played": "mp",
    "home_goals": "home",
    "away_goals": "away",
}

Selection = Sequence[str] | None


def filter_leagues(df: DataFrame, leagues: Selection) -> DataFrame:
    """Filter to the selected leagues. Return all rows if none is selected or there is no ``league`` column."""
    return (
        df.filter(col("league").isin(list(leagues)))
        if leagues and "league" in df.columns
        else df
    )


def filter_visible_leagues(df: DataFrame, leagues: Selection = None) -> DataFrame:
    """Filter to the selected leagues, or exclude the hidden leagues if none is selected."""
    return (
        filter_leagues(df, leagues)
        if leagues
        else df.filter(~col("league").isin(*HIDDEN_LEAGUES))
    )


def select_report_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select and alias the columns in ``labels``, skipping any that are missing."""
    return df.select(
        *(
            col(name).alias(label)
            for name, label in labels.items()
            if name in df.columns
        )
    )


def sort_mart(mart: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Sort a mart by league, then by rank."""
    return mart.orderBy("league", rank_col)


def available_leagues(df: DataFrame) -> DataFrame:
    """Return the distinct leagues listed in the sidebar, as ``name``."""
    return filter_visible_leagues(df).select(col("league").alias("name")).distinct()


def all_teams(df: DataFrame) -> DataFrame:
    """Return the distinct non-null teams in sides or a mart, as ``name``. Hidden leagues are included."""
    return df.select(col("team").alias("name")).dropna().distinct()


def selection_lists(df: DataFrame) -> DataFrame:
    """Build both sidebar lists in one pass over sides or a mart, numbered by name with defaults flagged."""
    visible_league = when(~col("league").isin(*HIDDEN_LEAGUES), col("league"))
    entries = df.select(visible_league.alias("league"), "team").unpivot(
        [], list(DEFAULT_SELECTION_COUNTS), "kind", "name"
    )
    numbered_df = with_row_numbers(
        entries.dropna().distinct(), ["kind"], position=["name"]
    )
    default_count = coalesce(
        *(when(col("kind") == kind, n) for kind, n in DEFAULT_SELECTION_COUNTS.items())
    )
    return numbered_df.withColumn("is_default", col("position") <= default_count)


def default_selection(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the leagues and teams that are selected when the dashboard opens."""

    def take_defaults(names: DataFrame, kind: str) -> list[str]:
        return [
            row.name
            for row in names.orderBy("name").take(DEFAULT_SELECTION_COUNTS[kind])
        ]

    return take_defaults(available_leagues(df), "league"), take_defaults(
        all_teams(df), "team"
    )


def home_away_by_league(matches: DataFrame, leagues: Selection = None) -> DataFrame:
    """Compute the average home and away goals per league."""
    avg_exprs = (
        avg("home_goals").alias("home_avg"),
        avg("away_goals").alias("away_avg"),
    )
    return filter_leagues(matches, leagues).groupBy("league").agg(*avg_exprs)


def team_stats(sides: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate comparison page stats per non-null team. Any match not won or drawn counts as a loss."""
    goals = col("goals_for")
    return (
        sides.filter(col("team").isNotNull())
        .groupBy(*group_cols, "team")
        .agg(
            count("*").alias("matches"),
            *sums("goals_for", "goals_against"),
            F.sum("win").alias("wins"),
            F.sum("draw").alias("draws"),
            (count("*") - F.sum("win") - F.sum("draw")).alias("losses"),
            sum_or_zero(when(at_home(), goals)).alias("home_goals"),
            sum_or_zero(when(~at_home(), goals)).alias("away_goals"),
        )
    )


def comparison_rates() -> dict[str, Column]:
    """Return the five team comparison rates as expressions over the columns of ``team_stats``."""
    return {
        "goals_per_match": ratio_or_zero("goals_for", "matches"),
        "conceded_per_match": ratio_or_zero("goals_against", "matches"),
        "win_pct": ratio_or_zero("wins", "matches", 100),
        "draw_pct": ratio_or_zero("draws", "matches", 100),
        "home_goals_pct": ratio_or_zero("home_goals", "goals_for", 100),
    }


def table_zones(
    standings: DataFrame,
    leagues: Selection = None,
    qualifying_places: int = QUALIFYING_PLACES,
    relegation_places: int = RELEGATION_PLACES,
) -> DataFrame:
    """Build the sorted standings report. If zones overlap in a small league, qualifying takes precedence."""
    visible_df = filter_visible_leagues(standings, leagues)
    with_counts_df = with_group_totals(
        visible_df, ["league"], count("*").alias("teams"), null_safe=False
    )
    zone = (
        when(col("rank") <= qualifying_places, "champions_league")
        .when(col("rank") > col("teams") - relegation_places, "relegation")
        .otherwise("mid_table")
    )
    labels = {"league": "league", **STANDINGS_LABELS, "zone": "zone"}
    return sort_mart(
        select_report_columns(with_counts_df.withColumn("zone", zone), labels)
    )


def points_quartiles(standings: DataFrame) -> DataFrame:
    """Compute the exact, interpolated 25th and 75th percentiles of points per league.

    Spark keeps one count per distinct value, so the aggregation state stays small regardless of team count.
    """
    quartiles = percentile("points", [0.25, 0.75])
    return standings.groupBy("league").agg(
        quartiles[0].alias("q25"), quartiles[1].alias("q75")
    )


def points_bands(standings: DataFrame, leagues: Selection = None) -> DataFrame:
    """Assign each team a band by its league's points quartiles. Boundary values go to the outer band."""
    teams = filter_visible_leagues(standings, leagues).select(
        "league", "team", "points"
    )
    points = col("points")
    band = (
        when(points >= col("q75"), "top")
        .when(points <= col("q25"), "bottom")
        .otherwise("middle")
    )
    return salted_join(
        teams, points_quartiles(teams), ["league"], null_safe=False
    ).withColumn("band", band)


def _filter_top_scorers(scorers: DataFrame, leagues: Selection, n: int) -> DataFrame:
    return filter_visible_leagues(scorers, leagues).filter(col("league_rank") <= n)


def top_scoring_teams(
    scorers: DataFrame, leagues: Selection = None, n: int = TOP_SCORING_TEAMS
) -> DataFrame:
    """Build the sorted scorers report with each league's ``n`` highest-scoring teams."""
    labels = {"league": "league", **SCORER_LABELS}
    return sort_mart(
        select_report_columns(_filter_top_scorers(scorers, leagues, n), labels)
    )


def venue_goal_split(
    scorers: DataFrame, leagues: Selection = None, n: int = TOP_SCORING_TEAMS
) -> DataFrame:
    """Sum the home and away goals of each league's ``n`` highest-scoring teams."""
    per_league = _filter_top_scorers(scorers, leagues, n).groupBy("league")
    return per_league.agg(count("*").alias("teams"), *sums("home_goals", "away_goals"))
