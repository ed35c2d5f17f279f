"""Feature engineering for the outcome model. All test matches are synthetic."""

import itertools
import re

import pytest

from tests.tables import create_df, match
from touchline.models import outcomes
from touchline.operators.staging import finished_matches

ROWS = [
    match(home, away, i % 4, i % 3, f"{1 + i % 9}/9/24")
    for i, (home, away) in enumerate(itertools.permutations("ABCDEF", 2))
]
ROWS += [
    *ROWS[:3],
    match("A", "B", 2, 0, "1/9/24", "L2"),
    match("B", "A", 1, 1, "8/9/24", "L2"),
]


def build_fixtures_with_form(session):
    return outcomes.fixtures_with_form(
        finished_matches(create_df(session, "raw_matches", ROWS))
    )


def test_non_skewed_leagues_are_shuffled_once(spark, monkeypatch, capsys):
    original_checkpointed = outcomes.checkpointed
    monkeypatch.setattr(
        outcomes,
        "checkpointed",
        lambda df: df.explain("formatted") or original_checkpointed(df),
    )
    build_fixtures_with_form(spark)
    assert len(re.findall(r"\) Exchange\n", capsys.readouterr().out)) == 1


def test_skew_handling_does_not_change_features(spark, splitting_spark):
    expected, actual = (
        sorted(build_fixtures_with_form(session).collect())
        for session in (spark, splitting_spark)
    )
    assert len(expected) == len(ROWS) - 3
    for expected_row, actual_row in zip(expected, actual, strict=True):
        assert expected_row[:-1] == actual_row[:-1]
        assert list(expected_row.features) == pytest.approx(list(actual_row.features))
