"""Data quality audits for errors that the marts do not check. All take raw match rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    unhex,
    when,
)

from touchline.functions.calendar import season_code
from touchline.functions.parsing import is_unparseable
from touchline.operators.feed import MATCH_KEY, latest_updates
from touchline.operators.ordering import prepend_group_hash
from touchline.operators.skew import find_hot_keys, join_on
from touchline.operators.staging import (
    AWAY_WIN,
    DRAW,
    FIXTURE_KEY,
    HOME_WIN,
    RESULTS,
    stage_matches,
)

SCORE_COLUMNS = ("home_goals", "away_goals", "result")


def _count_distinct_scores() -> Column:
    return count_distinct(struct(*SCORE_COLUMNS)).alias("n_scores")


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Count the unparseable date and goal values that would fail strict staging, by match."""
    column_mapping = {
        "date_text": "match_date",
        "fthg": "home_goals",
        "ftag": "away_goals",
    }
    rejects = (
        when(
            is_unparseable(source, col(staged)),
            struct(lit(source).alias("column_name"), col(source).alias("raw_value")),
        )
        for source, staged in column_mapping.items()
    )
    errors = stage_matches(raw).select(
        "league", "match_id", inline(array_compact(array(*rejects)))
    )
    return errors.groupBy(*errors.columns).agg(count("*").alias("n_rows"))


def duplicate_match_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate match IDs with their counts of rows, distinct leagues and distinct scores."""
    staged = stage_matches(raw).select(
        unhex("match_id").alias("digest"), "league", *SCORE_COLUMNS
    )
    non_skewed, skewed = find_hot_keys(staged, ["digest"]).separate(staged)
    # Distinct counts shuffle each row several times, so filter out unique keys first.
    with_counts = non_skewed.withColumn(
        "copies", count("*").over(Window.partitionBy("digest"))
    )
    duplicates = with_counts.filter("copies > 1").drop("copies").union(skewed)
    per_key = duplicates.groupBy(lower(F.hex("digest")).alias("match_id"))
    metrics = (
        count("*").alias("n_rows"),
        count_distinct("league").alias("n_leagues"),
        _count_distinct_scores(),
    )
    return per_key.agg(*metrics).filter("n_rows > 1")


def result_consistency(raw: DataFrame) -> DataFrame:
    """Count rows with inconsistent results, goals or statistics, by match and violated rule."""
    home, away, result = map(col, SCORE_COLUMNS)
    expected_result = (
        when(home > away, HOME_WIN).when(home < away, AWAY_WIN).when(home == away, DRAW)
    )
    non_null_count = sum(
        col(column).isNotNull().cast("int") for column in SCORE_COLUMNS
    )
    rules = {
        "unknown_result": ~result.isin(*RESULTS),
        "result_contradicts_goals": result.isin(*RESULTS) & (result != expected_result),
        "incomplete_score": non_null_count.between(1, len(SCORE_COLUMNS) - 1),
        "negative_goals": (home < 0) | (away < 0),
        "half_time_above_full_time": (col("hthg") > home) | (col("htag") > away),
        "on_target_above_shots": (col("hst") > col("hsh")) | (col("ast") > col("ash")),
        "plays_itself": col("home_team") == col("away_team"),
    }
    violation = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    errors = (
        stage_matches(raw)
        .select("league", "match_id", violation.alias("rule"))
        .filter(col("rule").isNotNull())
    )
    return errors.groupBy(*errors.columns).agg(count("*").alias("n_rows"))


def feed_disagreements(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile the snapshot with each match's latest update, returning mismatches with a ``finding``.

    A match is ``withdrawn`` in the feed but still in the snapshot, ``missing`` from the snapshot, ``unscored``
    in all its snapshot rows, or has a row whose score ``differs``. Both sources are reduced to one row per
    match before the join: all rows have a given score if and only if the minimum and maximum both equal it.
    """
    score = struct(*SCORE_COLUMNS)
    grouped = stage_matches(raw).groupBy(*MATCH_KEY)
    per_match = grouped.agg(
        count("*").alias("snapshot_rows"),
        F.min(score).alias("least"),
        F.max(score).alias("greatest"),
    )
    in_snapshot = col("snapshot_rows") > 0
    null_score = struct(*(lit(None).alias(column) for column in SCORE_COLUMNS))
    finding = (
        when(col("withdrawn"), when(in_snapshot, "withdrawn"))
        .when(~in_snapshot, "missing")
        .when((col("least") == score) & (col("greatest") == score), None)
        .when(col("greatest") == null_score, "unscored")
        .otherwise("differs")
    )
    return (
        join_on(stage_matches(latest_updates(updates)), per_match, MATCH_KEY, "left")
        .fillna(0, ["snapshot_rows"])
        .select(
            "update_id",
            *MATCH_KEY,
            *SCORE_COLUMNS,
            "snapshot_rows",
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def audit_season_dates(archive: DataFrame) -> DataFrame:
    """Count archived rows by their recorded season and the season derived from their match date."""
    derived = col("date_season")
    status = (
        when(derived.isNull(), "undated")
        .when(derived == col("season"), "ok")
        .otherwise("misfiled")
    )
    return (
        stage_matches(archive)
        .withColumn("date_season", season_code("match_date"))
        .groupBy("league", "season", "date_season")
        .agg(
            status.alias("status"),
            count("*").alias("n_rows"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def fixture_coverage(archive: DataFrame) -> DataFrame:
    """Measure each season's completeness against a double round-robin schedule.

    Missing pairings are counted by subtraction, which avoids generating every expected pairing.
    """
    home, away = col("hometeam"), col("awayteam")
    is_home = col("hosting")
    sides = archive.filter(home != away).withColumn(
        "hosting", explode(lit([True, False]))
    )
    team = when(is_home, home).otherwise(away)
    opponent = when(is_home, away).otherwise(home)
    pairs = sides.groupBy("season", "league", team.alias("team"), opponent).agg(
        count_if(is_home).alias("hosted"), count_if(~is_home).alias("visited")
    )
    home_count = col("hosted")
    seasons = pairs.groupBy("season", "league").agg(
        count_distinct("team").alias("teams"),
        count_if(home_count > 0).alias("listed_pairings"),
        count_if(home_count > 1).alias("repeated_pairings"),
        count_if((home_count > 0) & (col("visited") == 0)).alias("one_way_pairings"),
    )
    expected = col("teams") * (col("teams") - 1)
    missing = expected - col("listed_pairings")
    return seasons.select(
        "season",
        "league",
        "teams",
        expected.alias("expected_pairings"),
        "listed_pairings",
        missing.alias("missing_pairings"),
        "repeated_pairings",
        "one_way_pairings",
        ((missing == 0) & (col("repeated_pairings") == 0)).alias("complete"),
    )


def dedupe_matches(raw: DataFrame) -> DataFrame:
    """Deduplicate matches regardless of date format, keeping the most recently extracted row."""
    season_columns = ["season"] if "season" in raw.columns else []
    latest = F.max(struct("extracted_at", *SCORE_COLUMNS, *season_columns)).alias(
        "kept"
    )
    hashed, group_key = prepend_group_hash(
        stage_matches(raw).dropna(subset=FIXTURE_KEY), FIXTURE_KEY
    )
    latest_columns = (
        f"kept.{column}" for column in (*season_columns, *SCORE_COLUMNS, "extracted_at")
    )
    matches = hashed.groupBy(*group_key).agg(
        latest, count("*").alias("n_rows"), _count_distinct_scores()
    )
    return matches.select(*FIXTURE_KEY, *latest_columns, "n_rows", "n_scores")


def unidentifiable_rows(archive: DataFrame) -> DataFrame:
    """Return the raw rows that ``dedupe_matches`` drops for an incomplete key, with the ``reason``."""
    missing_team = col("home_team").isNull() | col("away_team").isNull()
    reason = when(missing_team, "no_team").when(col("match_date").isNull(), "bad_date")
    return (
        stage_matches(archive)
        .select(*archive.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
