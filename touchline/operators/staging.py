"""Stage raw source rows as typed matches, and explode matches into one row per team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from touchline.functions import parsing
from touchline.functions.calendar import month_label, season_code, week_label
from touchline.functions.identifiers import surrogate_key_sql

# Result codes used by the source, and the points awarded for a win and a draw.
HOME_WIN, DRAW, AWAY_WIN = RESULTS = ("H", "D", "A")
WIN_POINTS, DRAW_POINTS = 3, 1

# Natural keys for a team and a match. The match key does not depend on the source date format.
TEAM = ["league", "team"]
FIXTURE_KEY = ["league", "match_date", "home_team", "away_team"]

# SQL expression for each staged column. The surrogate key uses the raw date string, not the parsed date.
STAGED_COLUMNS = {
    "match_id": surrogate_key_sql("date_text", "hometeam", "awayteam"),
    "league": "league",
    "league_code": "league_code",
    "match_date": parsing.parse_date_sql("date_text"),
    "home_team": "hometeam",
    "away_team": "awayteam",
    "home_goals": parsing.cast_goals_sql("fthg"),
    "away_goals": parsing.cast_goals_sql("ftag"),
    "result": "ftr",
    "extracted_at": "extracted_at",
}


def stage_matches(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed and renamed match columns to raw rows, without filtering or deduplicating.

    Unparseable dates and goals become null, or fail the query if ``strict``.
    """
    columns = {name: expr(sql) for name, sql in STAGED_COLUMNS.items() if name != sql}
    if strict:
        columns["match_date"] = parsing.parse_date_strict("date_text")
        columns["home_goals"] = parsing.cast_goals_strict("fthg")
        columns["away_goals"] = parsing.cast_goals_strict("ftag")
    return raw_df.withColumns(columns)


def stg_matches(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Build the staging view by selecting only the staged columns from ``stage_matches``."""
    return stage_matches(raw_df, strict).select(*STAGED_COLUMNS)


def staging_query(raw_relation: str) -> str:
    """Return the SQL for the staging view over a table name or a parenthesised subquery."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in STAGED_COLUMNS.items())
    return f"SELECT {columns} FROM {raw_relation}"


def enrich_matches(raw_df: DataFrame) -> DataFrame:
    """Stage matches for the dashboard, adding total goals and month, week and season labels."""
    staged_df = stage_matches(raw_df).withColumn(
        "match_date", parsing.parse_date_lenient("date_text")
    )
    return staged_df.withColumns(
        {
            "total_goals": col("home_goals") + col("away_goals"),
            "month": month_label("match_date"),
            "week": week_label("match_date"),
            "season": season_code("match_date"),
        }
    )


def finished_matches(raw_df: DataFrame) -> DataFrame:
    """Return staged matches that have two different teams and a valid date, score and result."""
    filtered_df = stage_matches(raw_df).filter(
        col("result").isin(*RESULTS) & (col("home_team") != col("away_team"))
    )
    is_valid = (
        (col("home_goals") >= 0)
        & (col("away_goals") >= 0)
        & col("match_date").isNotNull()
    )
    # Filter by exploding zero or one element. A predicate would be pushed down and repeat the parsing.
    return filtered_df.withColumn("_once", explode(when(is_valid, lit([True])))).drop(
        "_once"
    )


def at_home() -> Column:
    """Return a predicate that is true for the home side."""
    return col("venue") == "home"


def by_venue(home: Column | str, away: Column | str) -> Column:
    """Return ``home`` for the home side and ``away`` otherwise."""
    home, away = (
        col(value) if isinstance(value, str) else value for value in (home, away)
    )
    return when(at_home(), home).otherwise(away)


def team_matches(matches: DataFrame) -> DataFrame:
    """Explode each staged match into one row per side in a single scan, keeping the match columns.

    The outcome is derived only from ``result``, never from the goals. For an unknown result, ``win``,
    ``draw`` and ``loss`` are all 0, but ``form_result`` is ``L``.
    """
    result = col("result")
    is_win = result == by_venue(lit(HOME_WIN), lit(AWAY_WIN))
    is_loss = result == by_venue(lit(AWAY_WIN), lit(HOME_WIN))
    is_draw = result == DRAW
    goals_for = by_venue("home_goals", "away_goals")
    goals_against = by_venue("away_goals", "home_goals")
    return matches.withColumn("venue", explode(lit(["home", "away"]))).withColumns(
        {
            "team": by_venue("home_team", "away_team"),
            "opponent": by_venue("away_team", "home_team"),
            "goals_for": goals_for,
            "goals_against": goals_against,
            "goal_diff": goals_for - goals_against,
            "win": when(is_win, 1).otherwise(0),
            "draw": when(is_draw, 1).otherwise(0),
            "loss": when(is_loss, 1).otherwise(0),
            "points": when(is_win, WIN_POINTS).when(is_draw, DRAW_POINTS).otherwise(0),
            "form_result": when(is_win, "W").when(is_draw, "D").otherwise("L"),
        }
    )
