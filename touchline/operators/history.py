"""Historical form, streaks and records. All operators take finished matches or their sides.

Rows are reduced to a few per date before any window over a team's history is applied. Dates range from
1900 to 2099, so window partitions are bounded regardless of how many rows a team has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    lag,
    length,
    row_number,
    struct,
    substring,
    unix_date,
    when,
)

from touchline.functions.arithmetic import sums
from touchline.operators.marts import FORM_LENGTH
from touchline.operators.ordering import top_n_per_group
from touchline.operators.skew import find_hot_keys, lookup_join, salted_join
from touchline.operators.staging import AWAY_WIN, DRAW, FIXTURE_KEY, HOME_WIN, TEAM
from touchline.sources.scratch import checkpointed

OUTCOME_COUNTS = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
MATCH_COUNTS = ("matches", *OUTCOME_COUNTS, "goals")

CONGESTION_DAYS = 14


def match_counts() -> list[Column]:
    """Return the aggregate expressions for ``MATCH_COUNTS``, all of which are additive."""
    return [
        count("*").alias("matches"),
        *(
            count_if(col("result") == result).alias(name)
            for name, result in OUTCOME_COUNTS.items()
        ),
        F.sum(col("home_goals") + col("away_goals")).alias("goals"),
    ]


def with_team_metrics(
    fixtures: DataFrame, metrics: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join ``metrics``, keyed by ``on`` and ``team``, for both teams as ``home_...`` and ``away_...`` columns."""
    joined = fixtures
    for venue in ("home", "away"):
        prefixed = metrics.withColumnsRenamed(
            {c: f"{venue}_{c}" for c in metrics.columns if c not in on}
        )
        join_key = [*on, f"{venue}_team"]
        joined = salted_join(
            joined, prefixed, join_key, "left", hot=find_hot_keys(fixtures, join_key)
        )
    return joined


def with_league_details(totals: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``country`` and ``tier`` to metrics aggregated by ``league_code``. Both are null for unlisted leagues."""
    details = leagues.select("league_code", "country", "tier")
    return lookup_join(totals, details, ["league_code"], "left")


def pre_match_form(sides: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Return each team's rest days and form over its last ``n`` matches before each date it played."""
    metrics = ["points", "goals_for", "goals_against"]
    day_key = [*TEAM, "match_date"]
    daily = top_n_per_group(
        sides.select(*day_key, "form_result", *metrics),
        day_key,
        [*map(desc, metrics)],
        n,
        "place",
    )
    team_window = Window.partitionBy(*TEAM).orderBy("match_date", desc("place"))

    def build_lags(column: str, default: int | str) -> list[Column]:
        return [
            lag(column, offset, default).over(team_window) for offset in range(1, n + 1)
        ]

    form = daily.select(
        *day_key,
        concat(*build_lags("form_result", "")).alias("form_before"),
        *(
            sum(build_lags(metric, 0)).cast("long").alias(f"{metric}_before")
            for metric in metrics
        ),
        datediff("match_date", lag("match_date").over(team_window)).alias("rest_days"),
    )
    # Keep the first row per date, the only one whose lags exclude matches from that same date.
    first_of_day = form.filter(~col("rest_days").eqNullSafe(0))
    return first_of_day.select(
        *day_key,
        length("form_before").alias("prior_matches"),
        *form.columns[len(day_key) :],
    )


def team_streaks(sides: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak.

    Matches on the same date are ordered as draws, then losses, then wins.
    """
    result = col("form_result")
    team_window = Window.partitionBy(*TEAM).orderBy("match_date", result)
    daily_counts = sides.groupBy(*TEAM, "match_date", result).agg(
        count("*").alias("length")
    )
    played = col("played")

    def streak_length(*outcomes: str) -> Column:
        return played - F.max(when(result.isin(*outcomes), 0).otherwise(played)).over(
            team_window
        )

    streaks = (
        daily_counts.withColumn("played", F.sum("length").over(team_window))
        .withColumns(
            {
                "W": streak_length("W"),
                "D": streak_length("D"),
                "L": streak_length("L"),
                "unbeaten": streak_length("W", "D"),
            }
        )
        .withColumn(
            "began",
            F.max(when(col("W") == col("length"), col("match_date"))).over(team_window),
        )
    )
    best_streak = F.max(
        when(
            result == "W",
            struct("W", (-played).alias("earliness"), "began", "match_date"),
        )
    )
    current_streak = F.max(
        struct(played, result, greatest("W", "D", "L").alias("length"))
    )
    return streaks.groupBy(*TEAM).agg(
        F.max(played).alias("matches"),
        F.max("W").alias("longest_winning"),
        best_streak["began"].alias("winning_from"),
        best_streak["match_date"].alias("winning_to"),
        F.max("unbeaten").alias("longest_unbeaten"),
        F.max("L").alias("longest_losing"),
        current_streak["form_result"].alias("current_result"),
        current_streak["length"].alias("current_length"),
    )


def head_to_head_records(sides: DataFrame) -> DataFrame:
    """Return the record for each pair of teams that have met. ``team_a`` is the name that sorts first."""
    team_a_sides = sides.filter(col("team") < col("opponent"))
    return team_a_sides.groupBy(
        col("team").alias("team_a"), col("opponent").alias("team_b")
    ).agg(
        count("*").alias("meetings"),
        F.sum("win").alias("a_wins"),
        F.sum("draw").alias("draws"),
        F.sum("loss").alias("b_wins"),
        F.sum("goals_for").alias("a_goals"),
        F.sum("goals_against").alias("b_goals"),
        count_distinct("league").alias("leagues"),
        F.min("match_date").alias("first_met"),
        F.max("match_date").alias("last_met"),
    )


def division_moves(sides: DataFrame, leagues: DataFrame) -> DataFrame:
    """Find promotions and relegations between consecutive seasons, with points per match before and after.

    A team's tier for a season is the one in which it played the most matches.
    """
    club_key = ["country", "team"]
    per_league = sides.groupBy("league_code", "season", "team").agg(
        count("*").alias("matches"), *sums("points")
    )
    per_tier = (
        with_league_details(per_league, leagues)
        .dropna(subset=["country", "tier"])
        .groupBy(*club_key, "season", "tier")
        .agg(*sums("matches"), (F.sum("points") / F.sum("matches")).alias("ppm"))
    )
    seasons = checkpointed(
        top_n_per_group(
            per_tier, [*club_key, "season"], [desc("matches"), "tier"], 1, "choice"
        )
    )
    before = seasons.select(
        *club_key, substring("season", -2, 2), "season", "tier", "ppm"
    ).toDF(*club_key, "summer", "from_season", "from_tier", "ppm_before")
    after = seasons.select(
        *club_key, substring("season", 1, 2), "season", "tier", "ppm"
    ).toDF(*club_key, "summer", "to_season", "to_tier", "ppm_after")
    move_type = when(col("to_tier") < col("from_tier"), "promoted").otherwise(
        "relegated"
    )
    return (
        before.join(after, [*club_key, "summer"])
        .filter(col("from_tier") != col("to_tier"))
        .withColumn("move", move_type)
        .select(
            *club_key,
            "from_season",
            "to_season",
            "from_tier",
            "to_tier",
            "move",
            "ppm_before",
            "ppm_after",
        )
    )


def goals_rollup(sides: DataFrame, leagues: DataFrame) -> DataFrame:
    """Roll up goals and outcomes by league and season, with league, country and season subtotals and a grand total."""
    # Each match is counted once per side, which doubles the counts but does not affect the ratios.
    per_team = sides.groupBy("league_code", "league", "season", "team").agg(
        *match_counts()
    )
    grouping_sets = [
        ("country", "league", "season"),
        ("country", "league"),
        ("country",),
        ("season",),
        (),
    ]
    by_country, by_league, by_season = (
        grouping(column) == 0 for column in grouping_sets[0]
    )
    level = (
        when(by_league & by_season, "league_season")
        .when(by_league, "league")
        .when(by_country, "country")
        .when(by_season, "season")
        .otherwise("all")
    )
    matches = F.sum("matches")
    metrics = {
        "matches": expr("sum(matches) DIV 2"),
        "teams": count_distinct("team"),
        "avg_goals": F.sum("goals") / matches,
        "home_win_pct": 100 * F.sum("home_wins") / matches,
        "draw_pct": 100 * F.sum("draws") / matches,
        "away_win_pct": 100 * F.sum("away_wins") / matches,
    }
    return (
        with_league_details(per_team, leagues)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *grouping_sets[0], *metrics)
    )


def scoreline_distribution(matches: DataFrame) -> DataFrame:
    """Compute scoreline frequencies per league. Goal counts have at most three digits, which bounds the window."""
    league_window = Window.partitionBy("league")
    frequency_window = league_window.orderBy(
        desc("matches"), "home_goals", "away_goals"
    )
    league_total = F.sum("matches").over(league_window)
    scorelines = matches.groupBy("league", "home_goals", "away_goals").agg(
        count("*").alias("matches")
    )
    return scorelines.withColumns(
        {
            "share": col("matches") / league_total,
            "frequency_rank": row_number().over(frequency_window).cast("long"),
            "cumulative_share": F.sum("matches").over(frequency_window) / league_total,
        }
    )


def fixture_congestion(matches: DataFrame, days: int = CONGESTION_DAYS) -> DataFrame:
    """Aggregate outcomes by each side's load: its number of distinct match dates in the preceding ``days``."""
    fixtures = checkpointed(matches.groupBy(*FIXTURE_KEY).agg(*match_counts()))
    team = explode(array("home_team", "away_team")).alias("team")
    lookback_window = (
        Window.partitionBy(*TEAM)
        .orderBy(unix_date("match_date"))
        .rangeBetween(-days, -1)
    )
    match_days = fixtures.select("league", "match_date", team).distinct()
    loads = checkpointed(
        match_days.withColumn("load", count("*").over(lookback_window).cast("int"))
    )
    return (
        with_team_metrics(fixtures, loads, ["league", "match_date"])
        .groupBy("league", "home_load", "away_load")
        .agg(
            *sums("matches", *OUTCOME_COUNTS),
            (F.sum("goals") / F.sum("matches")).alias("avg_goals"),
        )
    )
