"""Process the result feed, in which each update lists, scores, corrects or withdraws a match."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from touchline.functions.parsing import is_unparseable
from touchline.operators.ordering import prepend_group_hash, with_offset_value
from touchline.operators.staging import stage_matches

# Raw string columns that identify a match in the feed, and those that hold its score.
MATCH_KEY = ["league", "date_text", "hometeam", "awayteam"]
RAW_SCORE_COLUMNS = ["fthg", "ftag", "ftr"]

# The update that sorts last by these columns takes precedence, regardless of arrival order.
UPDATE_ORDER = ["published_at", "update_id"]


def has_match_key() -> Column:
    """Check that an update's date and team key columns are non-null."""
    return (
        col("date_text").isNotNull()
        & col("hometeam").isNotNull()
        & col("awayteam").isNotNull()
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per match, which may be a withdrawal. Supports batch and streaming input."""
    latest = F.max(
        struct(
            *UPDATE_ORDER, "withdrawn", "received_at", "league_code", *RAW_SCORE_COLUMNS
        )
    )
    hashed, group_key = prepend_group_hash(updates.filter(has_match_key()), MATCH_KEY)
    return (
        hashed.groupBy(*group_key)
        .agg(latest.alias("latest"))
        .select(*MATCH_KEY, "latest.*")
    )


def results_as_of(updates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return point-in-time results as raw matches, using updates published and received by ``as_of``."""
    known_updates = updates.filter(
        (col("published_at") <= as_of) & (col("received_at") <= as_of)
    )
    return latest_updates(known_updates).filter("NOT withdrawn")


def with_status(updates: DataFrame) -> DataFrame:
    """Stage updates with a ``status``: ``ok``, or the first error that excludes a row from the staged table."""
    has_invalid_goals = is_unparseable("fthg", col("home_goals")) | is_unparseable(
        "ftag", col("away_goals")
    )
    status = (
        when(col("home_team").isNull() | col("away_team").isNull(), "no_team")
        .when(col("match_date").isNull(), "bad_date")
        .when(has_invalid_goals, "bad_goals")
        .otherwise("ok")
    )
    return stage_matches(updates).withColumn("status", status)


def result_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each match's published states and their validity intervals."""
    score_columns = [
        when(~col("withdrawn"), col(column)).alias(column)
        for column in ("home_goals", "away_goals", "result")
    ]
    states = stage_matches(updates.filter(has_match_key())).select(
        *MATCH_KEY, *UPDATE_ORDER, struct("withdrawn", *score_columns).alias("state")
    )
    with_previous = with_offset_value(
        states.distinct(), MATCH_KEY, UPDATE_ORDER, "state", -1, "state_before"
    )
    changes = with_previous.filter(
        ~col("state").eqNullSafe(col("state_before"))
    ).select(*states.columns)
    return with_offset_value(
        changes, MATCH_KEY, UPDATE_ORDER, "published_at", 1, "valid_to"
    ).select(
        "update_id",
        *MATCH_KEY,
        col("position").cast("int").alias("version"),
        "state.*",
        col("published_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
