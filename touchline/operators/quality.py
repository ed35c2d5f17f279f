"""Declarative data quality tests for the staging view and the marts.

Each ``check_`` function returns the failing rows or keys, so a test passes when its result is empty.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class NotNullTest:
    """Test that a column contains no nulls."""

    column: str
    name = "not_null"

    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the test."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRangeTest:
    """Test that a column's values are within inclusive bounds. Nulls pass."""

    column: str
    low: int | None = None
    high: int | None = None
    name = "accepted_range"

    def broken(self) -> Column:
        """Return a predicate that is true for rows that fail the test."""
        value = col(self.column)
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


@dataclass(frozen=True)
class UniqueTest:
    """Test that a column, or a combination of columns, has no duplicate values."""

    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        """The test name shown in reports."""
        return "unique" if len(self.columns) == 1 else "unique_combination"

    @property
    def column(self) -> str:
        """The comma-separated column names shown in reports."""
        return ",".join(self.columns)


DataTest = NotNullTest | AcceptedRangeTest | UniqueTest

# Data tests by model name.
DATA_TESTS: dict[str, Sequence[DataTest]] = {
    "stg_matches": [UniqueTest(("match_id",)), NotNullTest("match_id")],
    "league_standings": [
        UniqueTest(("league", "rank")),
        *map(NotNullTest, ["league", "team", "matches_played", "points", "rank"]),
        AcceptedRangeTest("matches_played", 0, 50),
    ],
    "team_form": [
        *map(NotNullTest, ["team", "form_last_5", "points_last_5"]),
        AcceptedRangeTest("points_last_5", 0, 15),
    ],
    "top_scorers": [
        *map(
            NotNullTest,
            ["league", "team", "total_goals", "goals_per_match", "league_rank"],
        ),
        AcceptedRangeTest("total_goals", 0),
    ],
}


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows with a null in any of the given columns."""
    return df.filter(
        reduce(Column.__or__, (NotNullTest(column).broken() for column in columns))
    )


def check_accepted_range(
    df: DataFrame, column: str, low: int | None = None, high: int | None = None
) -> DataFrame:
    """Return the rows where ``column`` is outside the inclusive bounds."""
    return df.filter(AcceptedRangeTest(column, low, high).broken())


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their count as ``n_rows``. Nulls are ignored for single-column keys."""
    keyed_df = df.dropna(subset=columns) if len(columns) == 1 else df
    return (
        keyed_df.groupBy(*columns).agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )


def run_data_tests(
    models: Mapping[str, DataFrame],
    tests: Mapping[str, Sequence[DataTest]] = DATA_TESTS,
) -> DataFrame:
    """Return one row per test with its ``failures`` count. Each model's row-level tests run in one pass."""
    reports = []
    for model, df in models.items():
        counts = [
            _build_test_struct(model, test, count_if(test.broken()))
            for test in _row_level_tests(tests[model])
        ]
        if counts:
            reports.append(df.agg(array(*counts).alias("outcomes")))
        for test in tests[model]:
            if isinstance(test, UniqueTest):
                outcome = array(_build_test_struct(model, test, count("*")))
                reports.append(
                    check_unique(df, *test.columns).agg(outcome.alias("outcomes"))
                )
    outcomes_df = reduce(DataFrame.union, reports).select(inline("outcomes"))
    return outcomes_df.withColumnRenamed("value", "failures").withColumn(
        "passed", col("failures") == 0
    )


def failing_rows(
    models: Mapping[str, DataFrame],
    key_cols: Sequence[str] = ("league", "team"),
    tests: Mapping[str, Sequence[DataTest]] = DATA_TESTS,
) -> DataFrame:
    """Return each failing row's ``key_cols`` and ``bad_value``, once per not-null or range test it fails."""

    def build_failure(model: str, test: NotNullTest | AcceptedRangeTest) -> Column:
        value = col(test.column) if isinstance(test, AcceptedRangeTest) else lit(None)
        return when(test.broken(), _build_test_struct(model, test, value.cast("long")))

    reports = (
        df.select(
            *key_cols,
            inline(
                array_compact(
                    array(*(build_failure(model, test) for test in row_tests))
                )
            ),
        )
        for model, df in models.items()
        if (row_tests := _row_level_tests(tests[model]))
    )
    failures_df = reduce(DataFrame.union, reports)
    return failures_df.select(
        "model", "test", "column_name", *key_cols, col("value").alias("bad_value")
    )


def _row_level_tests(
    tests: Sequence[DataTest],
) -> list[NotNullTest | AcceptedRangeTest]:
    return [test for test in tests if not isinstance(test, UniqueTest)]


def _build_test_struct(model: str, test: DataTest, value: Column) -> Column:
    labels = {"model": model, "test": test.name, "column_name": test.column}
    return struct(
        *(lit(text).alias(name) for name, text in labels.items()), value.alias("value")
    )
