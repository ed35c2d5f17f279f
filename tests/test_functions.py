"""Tests for column expressions against hand-computed values and plain Python equivalents."""

import csv
import datetime as dt
import io
import itertools
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import collect_rows
from tests.tables import create_df, match
from touchline.functions import calendar, parsing
from touchline.functions.arithmetic import ratio_or_zero, rounded_ratio
from touchline.functions.identifiers import surrogate_key
from touchline.operators.staging import stg_matches
from touchline.sources.tables import literal_table


def evaluate_columns(spark, values, data_type, *columns):
    return collect_rows(
        literal_table(spark, [(value,) for value in values], f"x {data_type}").select(
            *columns
        )
    )


def test_dates_are_parsed_day_first_with_century_pivot(spark):
    march_5 = dt.date(2025, 3, 5)
    cases = {
        **dict.fromkeys(
            ["05/03/25", "05/03/2025", "5/3/25", "5/3/2025"], (march_5, march_5)
        ),
        "14/08/93": (dt.date(1993, 8, 14),) * 2,
        "01/01/68": (dt.date(2068, 1, 1),) * 2,
        "01/01/69": (dt.date(2069, 1, 1), dt.date(1969, 1, 1)),
        "01/01/2069": (dt.date(2069, 1, 1),) * 2,
        "01/01/70": (dt.date(1970, 1, 1),) * 2,
        **dict.fromkeys(
            [
                "31/02/25",
                "junk",
                "2025-03-05",
                "5/3/25 ",
                "5/3/25\n",
                "5/3/2100",
                "",
                None,
            ],
            (None, None),
        ),
    }
    parsed = evaluate_columns(
        spark, cases, "string", parsing.parse_date("x"), parsing.parse_date_lenient("x")
    )
    assert parsed == list(cases.values())


def test_goals_round_half_to_even(spark):
    cases = {
        "2": 2,
        "2.0": 2,
        "2.5": 2,
        "3.5": 4,
        "2.50000000000000000001": 3,
        f"2.5{'0' * 40}1": 3,
        f"3.4{'9' * 40}": 3,
        " 12 ": 12,
        "-1": -1,
        "999.9": 1000,
    }
    cases |= dict.fromkeys(
        ["", "abd", "1000", "1e1", "+1", "1.", ".5", "3*", "1\n", None]
    )
    assert evaluate_columns(spark, cases, "string", parsing.cast_goals("x")) == [
        (goals,) for goals in cases.values()
    ]


@pytest.mark.parametrize(
    "fault", [{"date_text": "31/02/25"}, {"fthg": "abd"}, {"ftag": ""}]
)
def test_strict_staging_error_includes_unparseable_value(spark, fault):
    ((column, invalid_value),) = fault.items()
    raw_df = create_df(spark, "raw_matches", [match("A", "B", 1, 0) | fault])
    assert stg_matches(raw_df).count() == 1
    with pytest.raises(
        SparkRuntimeException, match=f"unreadable {column}: {invalid_value}"
    ):
        stg_matches(raw_df, strict=True).collect()


def test_strict_staging_allows_nulls(spark):
    raw_df = create_df(
        spark, "raw_matches", [match("A", "B", date=None), match("A", "B", 2, 1)]
    )
    assert collect_rows(stg_matches(raw_df, strict=True)) == collect_rows(
        stg_matches(raw_df)
    )


def test_match_key_depends_on_date_format(spark):
    rows = [(date, "Arsenal", "Chelsea") for date in ("01/01/25", "01/01/2025")]
    keys_df = literal_table(spark, rows, "d string, h string, a string").select(
        surrogate_key("d", "h", "a")
    )
    assert collect_rows(keys_df) == [
        ("173e82919db4990d19f5fcd7e9be048b",),
        ("adac18e69763e0fff04257fff90641e1",),
    ]


def test_period_labels(spark):
    cases = {
        dt.date(2025, 7, 31): ("2425", "2025-07", "2025-07-28/2025-08-03"),
        dt.date(2025, 8, 1): ("2526", "2025-08", "2025-07-28/2025-08-03"),
        dt.date(2025, 1, 1): ("2425", "2025-01", "2024-12-30/2025-01-05"),
        dt.date(1999, 8, 1): ("9900", "1999-08", "1999-07-26/1999-08-01"),
        dt.date(2009, 12, 31): ("0910", "2009-12", "2009-12-28/2010-01-03"),
        None: (None, "NaT", "NaT"),
    }
    labels = (
        label_fn("x")
        for label_fn in (
            calendar.season_code,
            calendar.month_label,
            calendar.week_label,
        )
    )
    assert evaluate_columns(spark, cases, "date", *labels) == list(cases.values())
    assert all(
        calendar.get_season_code(day) == season
        for day, (season, *_) in cases.items()
        if day
    )


def test_utc_conversions_ignore_session_time_zone(splitting_spark):
    iso_strings = [
        "2024-09-28T14:30:01.000000",
        "2025-04-05T13:59:59.000250",
        "1969-12-31T23:59:59.999999",
    ]
    timestamps = [dt.datetime.fromisoformat(f"{text}Z") for text in iso_strings]
    actual = evaluate_columns(
        splitting_spark,
        timestamps,
        "timestamp",
        calendar.format_utc_iso("x"),
        calendar.to_utc_date("x"),
    )
    assert actual == [
        (text, timestamp.date())
        for text, timestamp in zip(iso_strings, timestamps, strict=True)
    ]


def test_ratios(spark):
    pairs = list(itertools.product(range(-45, 90), [-16, 0, 3, 8, 16, 40]))
    ratios_df = literal_table(spark, pairs, "a bigint, b bigint").select(
        rounded_ratio("a", "b", 2), ratio_or_zero("a", "b")
    )
    assert collect_rows(ratios_df) == [
        (
            (
                float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
                if b
                else None
            ),
            a / b if b > 0 else 0,
        )
        for a, b in pairs
    ]
