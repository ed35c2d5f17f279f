"""Property-based tests for mart invariants that hold for any season."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import day_text, create_df, match
from touchline.operators.marts import build_marts, join_marts
from touchline.operators.staging import stage_matches, team_matches

TEAMS = st.sampled_from([None, "", "Ash", "Birch", "Cedar"])
GOALS = st.none() | st.integers(0, 4)
DATES = st.none() | st.integers(0, 9).map(day_text)
MATCHES = st.builds(
    match, TEAMS, TEAMS, GOALS, GOALS, DATES, st.sampled_from(["L1", "L2"])
)


def collect_mart_rows(raw_df):
    return (
        join_marts(build_marts(team_matches(stage_matches(raw_df))))
        .drop("calculated_at")
        .collect()
    )


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(MATCHES, min_size=30, max_size=60))
def test_marts_are_consistent_and_independent_of_row_order(spark, matches):
    teams = collect_mart_rows(create_df(spark, "raw_matches", matches))
    assert set(
        collect_mart_rows(
            create_df(spark, "raw_matches", reversed(matches)).repartition(3)
        )
    ) == set(teams)
    assert sum(team.matches_played for team in teams) == 2 * len(matches)

    teams_by_league = defaultdict(list)
    for team in teams:
        teams_by_league[team.league].append(team)
        assert team.points == 3 * team.wins + team.draws
        assert team.goals_for == team.total_goals
        assert (
            (team.form_last_5 is None)
            == (team.efficiency_rank is None)
            == (team.matches_played < 5)
        )
    for standings in teams_by_league.values():
        assert sum(team.wins - team.losses for team in standings) == 0
        assert sum(team.goal_difference or 0 for team in standings) == 0
        for rank_col in ("rank", "league_rank"):
            assert sorted(team[rank_col] for team in standings) == list(
                range(1, len(standings) + 1)
            )
