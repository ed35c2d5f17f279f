"""Detect schema drift and match data changes in the source between runs."""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    lower,
    posexplode,
    transform,
    when,
)

from touchline.operators.ingest import data_rows
from touchline.operators.staging import stage_matches
from touchline.sources.tables import literal_table

_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def column_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Profile each source column per run: file count, value and null counts, and inferred type.

    An integer column with nulls is inferred as ``double``, as in readers with no nullable integer type.
    """
    column_key = ["run_date", "column_name"]
    deduped_names = transform(
        "header", lambda name, i: when(array_position("header", name) == i + 1, name)
    )
    rows = data_rows(lines, files.withColumn("names", deduped_names))
    value = col("value")
    # 0 is an integer, 1 any other number and 2 a string, so a column's maximum gives its widest type.
    type_rank = (
        when(value.rlike(_INTEGER_PATTERN), 0)
        .when(value.rlike(_NUMBER_PATTERN), 1)
        .otherwise(2)
    )
    value_stats = (
        rows.select("run_date", "names", posexplode("fields").alias("place", "value"))
        .filter(value.isNotNull())
        .groupBy("run_date", get("names", "place").alias("column_name"))
        .agg(count("*").alias("n_values"), F.max(type_rank).alias("width"))
    )
    headers = files.select(
        "run_date", explode(array_distinct("header")).alias("column_name")
    )
    run_row_counts = files.groupBy("run_date").agg(F.sum("n_rows").alias("run_rows"))
    n_nulls = col("run_rows") - col("n_values")
    inferred = when(col("width") == 2, "string").when(
        (col("width") == 0) & (n_nulls == 0), "bigint"
    )
    # There is at most one run a day, so the row counts are safe to broadcast regardless of file count.
    return (
        headers.groupBy(*column_key)
        .agg(count("*").alias("n_files"))
        .join(value_stats, column_key, "left")
        .fillna(0, ["n_values"])
        .join(broadcast(run_row_counts), "run_date")
        .select(
            *column_key,
            lower("column_name").alias("stored_name"),
            "n_files",
            "n_values",
            n_nulls.alias("n_nulls"),
            inferred.otherwise("double").alias("inferred_type"),
        )
    )


def snapshot_changes(snapshots: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Return the matches added, removed, corrected or recounted between consecutive ``run_dates``.

    ``snapshots`` holds raw matches with a ``run_date``. Each row is counted as *after* in its own run's
    comparison and as *before* in the next one's, so all pairs of runs are compared in one aggregation.
    """
    run_mapping = [
        (run, later, earlier)
        for earlier, later in pairwise(sorted(run_dates))
        for run in (earlier, later)
    ]
    comparisons = literal_table(
        snapshots.sparkSession,
        run_mapping,
        "source_run date, run_date date, previous_run date",
    )
    # Broadcast the comparisons (at most two per run). A shuffle join would send a whole run to one task.
    staged = stage_matches(snapshots).withColumnRenamed("run_date", "source_run")
    joined = staged.join(broadcast(comparisons), "source_run")
    group_key = [
        "run_date",
        "previous_run",
        "league_code",
        "date_text",
        "hometeam",
        "awayteam",
    ]
    is_after = col("source_run") == col("run_date")
    before = col("rows_before")
    after = col("rows_after")
    per_score = joined.groupBy(*group_key, "home_goals", "away_goals", "result").agg(
        count_if(~is_after).alias("rows_before"), count_if(is_after).alias("rows_after")
    )
    per_match = per_score.groupBy(*group_key).agg(
        bool_or((before == 0) | (after == 0)).alias("scores_differ"),
        F.sum(before).alias("rows_before"),
        F.sum(after).alias("rows_after"),
    )
    change = (
        when(before == 0, "added")
        .when(after == 0, "removed")
        .when(col("scores_differ"), "corrected")
        .when(before != after, "recounted")
    )
    return per_match.select(
        *group_key, change.alias("change_type"), before, after
    ).dropna(subset="change_type")
