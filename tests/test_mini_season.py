"""Mart and dashboard tests on an eleven-match season with hand-calculated expected values."""

import datetime as dt

import pytest

from tests.compare import assert_rows, collect_rows
from tests.tables import create_df, match, write_tables
from touchline.jobs.dashboard import Dashboard
from touchline.operators import marts
from touchline.operators.staging import stage_matches, team_matches
from touchline.sources.tables import table_path

SEASON = [
    match("A", "B", 2, 1, "03/08/24"),
    match("C", "D", 0, 4, "04/08/2024"),
    match("B", "C", 1, 0, "05/08/24"),
    match("C", "A", 0, 0, "17/08/2024"),
    match("B", "A", 3, 1, "24/08/24"),
    match("A", "C", 3, 0, "31/08/2024"),
    match("C", "B", 0, 0, "01/09/24"),
    match("A", "B", 1, 1, "14/09/2024"),
    match("A", "C", date="21/09/24"),
    match("E", "F", 1, 0, "21/09/2024", "L2"),
    match("G", "E", date="28/09/2024", league="L2"),
]
AS_OF = dt.datetime(2025, 6, 1, 6, tzinfo=dt.UTC)


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return table_path(
        write_tables(tmp_path_factory.mktemp("season"), raw_matches=SEASON),
        "raw_matches",
    )


@pytest.fixture(scope="module")
def sides(spark):
    return team_matches(stage_matches(create_df(spark, "raw_matches", SEASON)))


def test_team_form_with_custom_window_size(sides):
    form_df = marts.team_form(sides, n=2).select(
        "team", "form_last_2", "form_percentage", "form_rank"
    )
    assert_rows(
        form_df,
        [
            ("B", "DD", 33.3, 1),
            ("A", "LD", 16.7, 2),
            ("C", "LD", 16.7, 3),
            ("E", "LW", 50.0, 1),
        ],
    )


def test_calculated_at_is_run_timestamp(sides):
    started_at = dt.datetime.now(dt.UTC)
    ((calculated_at,),) = set(
        collect_rows(marts.league_standings(sides).select("calculated_at"))
    )
    assert started_at <= calculated_at <= dt.datetime.now(dt.UTC)


def test_dashboard_is_empty_without_sources(spark, target):
    dashboard = Dashboard.open(spark, target, target)
    assert dashboard.default_view().isEmpty()
    assert dashboard.panels() == {}
