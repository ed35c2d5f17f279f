"""Large row groups are repartitioned so that no task holds one in full. All test matches are synthetic."""

import re

import pytest
from tests.tables import match, write_tables
from touchline.plans.analysis import queries as analysis
from touchline.plans.marts import queries as marts
from touchline.plans.modelling import queries as modelling
from touchline.plans.quality import queries as quality
from touchline.plans.upkeep import queries as upkeep
from touchline.session import SCAN_BYTES_CONF

QUERIES = [
    quality.mart_data_tests,
    modelling.elo_ratings,
    upkeep.season_rollover,
    quality.club_renames,
    marts.team_form,
    marts.last_five_matches,
    quality.mart_test_failures,
    analysis.pre_match_form,
    analysis.team_streaks,
]


class PlanCaptured(Exception):
    """Raised to abort a query once its first plan has been printed."""


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory):
    matches = [match(f"H{i:05}", f"A{i:05}", 1, 0) for i in range(6_000)]
    leagues = [{"league_code": "L1", "league": "L1", "country": "Norland", "tier": 1}]
    data_dir = tmp_path_factory.mktemp("row_group")
    return write_tables(
        data_dir, raw_matches=matches, match_archive=matches, leagues=leagues
    )


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(SCAN_BYTES_CONF, "10000")
    return session


@pytest.mark.parametrize("query", QUERIES)
def test_large_row_group_is_repartitioned_before_sort_or_aggregation(
    session, one_row_group, monkeypatch, capsys, query
):
    def explain_and_abort(df):
        df.explain()
        raise PlanCaptured

    monkeypatch.setattr(type(session.range(0)), "checkpoint", explain_and_abort)
    with pytest.raises(PlanCaptured):
        explain_and_abort(query(session, one_row_group))
    operators = re.findall(
        r"- (Exchange|Sort|\w+Aggregate|FileScan)\b", capsys.readouterr().out
    )
    assert operators[: operators.index("FileScan")][-1:] == ["Exchange"]
