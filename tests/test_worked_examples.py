"""Check queries against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

import datetime as dt
import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_rows
from tests.tables import KICK_OFF, match, update, write_tables
from touchline.plans.directory import discover_queries

EXAMPLES = {}


def register_example(query, columns, expected, where="true", **tables):
    """Register a query's input tables and its expected rows for the given columns and filter."""
    EXAMPLES[query] = tables, where, columns.split(), expected


def august_date(day):
    return dt.date(2024, 8, day)


def hours_after_kick_off(hours):
    return KICK_OFF + dt.timedelta(hours=hours)


def key(home, away, date="03/08/24"):
    return hashlib.md5(f"{date}-{home}-{away}".encode()).hexdigest()


def league(code, country=None, tier=None):
    return {"league_code": code, "league": code, "country": country, "tier": tier}


def make_page_view(request_id, leagues, team_a=None):
    return {"request_id": request_id, "selected_leagues": leagues, "team_a": team_a}


def odds(bookmaker, *prices):
    return {
        bookmaker + outcome: price for outcome, price in zip("hda", prices, strict=True)
    }


# Rows that every analysis of finished matches must exclude.
UNFINISHED_MATCHES = [
    match("A", "D"),
    match(None, "A", 1, 0),
    match("A", "A", 1, 0),
    match("A", "B", 9, 0, None),
]

# The 4th of August is a Sunday. A ends on 4 points, B and D on 3, and C on 1.
ROUND_MATCHES = [
    match("A", "B", 2, 0, "3/8/24", hthg=2, htag=0),
    match("C", "A", 1, 1, "4/8/24", hthg=1, htag=0),
    match("B", "C", 6, 1, "5/8/24", hthg=0, htag=1),
    match("D", "B", 1, 0, "17/8/24", hthg=2, htag=0),
    *UNFINISHED_MATCHES,
]

_HEADER = "Date,HomeTeam,AwayTeam,FTHG\n"

register_example(
    "last_five_matches",
    "match_number match_date venue form_from_here points_from_here goals_for_from_here goal_diff_from_here",
    [
        (1, None, "home", "LWDWL", 7, 3, -1),
        (2, august_date(6), "home", "WDWL", 7, 3, -1),
        (3, august_date(5), "home", "DWL", 4, 2, -2),
        (4, august_date(5), "home", "WL", 3, 2, -2),
        (5, august_date(4), "away", "L", 0, 0, -3),
        (1, None, "away", "L", 0, None, None),
    ],
    where="team = 'A' OR team IS NULL",
    raw_matches=[
        match("A", "B", 7, 0, "3/8/24"),
        match("B", "A", 3, 0, "4/8/24"),
        match("A", "B", 2, 1, "5/8/24"),
        match("A", "B", 0, 0, "5/8/24"),
        match("A", "B", 1, 0, "6/8/24"),
        match("A", None, date=None),
    ],
)

register_example(
    "mart_test_failures",
    "model test column_name team bad_value",
    [
        ("league_standings", "accepted_range", "matches_played", "A", 51),
        ("league_standings", "not_null", "team", None, None),
        ("top_scorers", "not_null", "team", None, None),
        ("top_scorers", "not_null", "total_goals", None, None),
        ("top_scorers", "not_null", "goals_per_match", None, None),
        ("top_scorers", "accepted_range", "total_goals", "C", -1),
    ],
    raw_matches=[match("A", "B", 1, 0)] * 50
    + [match("A", None), match("C", "D", -1, 0)],
)

register_example(
    "staging_rejects",
    "match_id column_name raw_value n_rows",
    [
        (key("A", "B", "29/02/25"), "date_text", "29/02/25", 2),
        (key("A", "B", "29/02/25"), "fthg", "1000", 2),
        (key("A", "B", "29/02/25"), "ftag", "", 2),
    ],
    raw_matches=[match("A", "B", date="29/02/25", fthg="1000", ftag="")] * 2
    + [match("A", "B", date="29/02/24", fthg=" 999 "), match("A", "B", date=None)],
)

register_example(
    "duplicate_match_ids",
    "match_id n_rows n_leagues n_scores",
    [(key("A", "B"), 3, 2, 2)],
    raw_matches=[
        match("A", "B", 2, 0),
        match("A", "B", 2, 0, league="L2", fthg="2.0"),
        match("A", "B"),
        match("A", "B", 2, 0, "3/8/24"),
    ],
)

register_example(
    "result_consistency_audit",
    "match_id rule n_rows",
    [
        (key("A", "A"), "plays_itself", 2),
        (key("A", "A"), "result_contradicts_goals", 2),
        (key("B", "X"), "unknown_result", 1),
        (key("B", "X"), "incomplete_score", 1),
        (key("C", "X"), "negative_goals", 1),
        (key("C", "X"), "half_time_above_full_time", 1),
        (key("C", "X"), "on_target_above_shots", 1),
    ],
    raw_matches=[
        *[match("A", "A", 1, 1, ftr="H")] * 2,
        match("B", "X", ftr="h"),
        match("C", "X", -1, 0, hthg=0, ast=3, ash=2),
        match("D", "X", 1, 0, hthg=1, hst=2, hsh=2),
        match("E", "X", hthg=1, hst=2),
    ],
)

register_example(
    "season_date_audit",
    "date_season status n_rows first_date last_date",
    [
        ("9900", "ok", 3, dt.date(1999, 8, 1), dt.date(2000, 7, 31)),
        ("0001", "misfiled", 1, dt.date(2000, 8, 1), dt.date(2000, 8, 1)),
        (None, "undated", 2, None, None),
    ],
    match_archive=[
        match("A", "B", date=date, season="9900")
        for date in ("1/8/99", "1/8/99", "31/7/00", "1/8/00", "", None)
    ],
)

register_example(
    "fixture_coverage",
    "league teams expected_pairings missing_pairings repeated_pairings one_way_pairings complete",
    [("L1", 3, 6, 3, 1, 1, False), ("L2", 2, 2, 0, 0, 0, True)],
    match_archive=[
        match(*teams) for teams in ("AB", "AB", "BA", "AC", "DD", ("E", None))
    ]
    + [match(*teams, date=None, league="L2") for teams in ("AB", "BA")],
)

register_example(
    "team_fixtures",
    "request_id league match_date venue opponent goals_for goals_against",
    [
        (1, "L1", august_date(3), "home", "A", 2, 1),
        (1, "L1", august_date(3), "away", "A", 1, 2),
        (2, "L1", august_date(3), "home", "A", 2, 1),
        (2, "L1", august_date(3), "away", "A", 1, 2),
        (2, "Championship", dt.date(1969, 1, 1), "away", None, None, None),
    ],
    raw_matches=[
        match("A", "A", 2, 1),
        match("a", "B"),
        match(None, "A", date="1/1/69", league="Championship"),
    ],
    dashboard_requests=[
        make_page_view(1, ["L1", "L1"], "A"),
        make_page_view(2, [], "A"),
    ]
    + [make_page_view(3, [None, "*"], "A"), make_page_view(4, None)],
)

register_example(
    "recent_matches",
    "request_id position match_date home_team total_goals",
    [
        *[(request_id, 99, august_date(5), "Z", 1) for request_id in (1, 2, 3)],
        *[(request_id, 100, august_date(5), "C", None) for request_id in (1, 2, 3)],
        (4, 1, august_date(5), "C", None),
        (4, 2, august_date(5), None, 4),
        (4, 3, None, "A", 0),
    ],
    where="position > 98 OR request_id > 3",
    raw_matches=[
        *[match("Z", "B", 1, 0, "5/8/24")] * 99,
        match("A", "D", 0, 0, None, "L2"),
        match(None, "D", 2, 2, "5/8/24", "L2"),
        match("C", "D", date="5/8/24", league="L2"),
    ],
    dashboard_requests=[
        make_page_view(request_id, leagues)
        for request_id, leagues in enumerate(
            [["L2", "L1", "L1"], ["L1", "L2"], [], ["L2", None], ["L3"]], 1
        )
    ],
)

register_example(
    "top_scoring_teams",
    "rank team goals gpg mp home away",
    [
        (1, None, None, None, 16, None, None),
        (2, "A", 1, 1.0, 1, 1, None),
        (15, "N", 1, 1.0, 1, 1, None),
    ],
    where="rank NOT BETWEEN 3 AND 14",
    raw_matches=[match(team, None, fthg="1") for team in "PONMLKJIHGFEDCBA"]
    + [match("A", "B", 5, 0, league="Championship")],
)

register_example(
    "result_versions",
    "update_id version withdrawn home_goals valid_from valid_to is_current",
    [
        (9, 1, False, None, hours_after_kick_off(1), hours_after_kick_off(2), False),
        (2, 2, False, 2, hours_after_kick_off(2), hours_after_kick_off(4), False),
        (4, 3, True, None, hours_after_kick_off(4), hours_after_kick_off(4), False),
        (5, 4, False, 2, hours_after_kick_off(4), None, True),
    ],
    result_feed=[
        update(5, 4, "A", "B", 2, 0),
        update(4, 4, "A", "B", 2, 0, withdrawn=True),
        update(3, 3, "A", "B", 2, 0, fthg="2.0"),
        *[update(2, 2, "A", "B", 2, 0)] * 2,
        update(9, 1, "A", "B"),
        update(6, 1, "A", None),
    ],
)

register_example(
    "home_away_tables",
    "venue team matches_played wins losses points goals_for rank",
    [
        ("home", "A", 1, 1, 0, 3, 1, 1),
        ("home", None, 1, 1, 0, 3, 1, 2),
        ("home", "B", 1, 0, 0, 0, None, 3),
        ("away", "C", 1, 0, 0, 0, None, 1),
        ("away", "B", 2, 0, 2, 0, 0, 2),
    ],
    raw_matches=[match(None, "B", 1, 0), match("A", "B", 1, 0), match("B", "C")],
)

MATCHES_WITH_ODDS = [
    match(
        "A", "B", 1, 0, **odds("bk1", 2.0, 4.0, 4.0), **odds("bk2", 2.0, 2.0, math.inf)
    ),
    match("A", "B", 0, 0, **odds("bk1", 1.0, 4.0, 4.0), **odds("bk2", 4.0, 2.0, 2.0)),
    match("A", "B", 0, 1, **odds("bk1", 2.0, None, 4.0)),
]
register_example(
    "luck_table",
    "team matches points expected_points luck_ratio",
    [("A", 2, 4, 1.75 + 1.0, 4 / 2.75), ("B", 2, 1, 1.0 + 1.6, 1 / 2.6)],
    raw_matches=MATCHES_WITH_ODDS,
)
register_example(
    "odds_comparison",
    "bookmaker matches avg_overround brier favourite_wins favourite_return",
    [
        ("bk1", 1, 1.0, 0.25 + 0.0625 + 0.0625, 1, 2.0),
        ("bk2", 1, 1.25, 0.04 + 0.36 + 0.16, 1, 2.0),
    ],
    match_archive=MATCHES_WITH_ODDS,
)

register_example(
    "group_standings",
    "group_team team points rank",
    [("A", "C", 3, 1), ("A", "A", 1, 2), ("A", "B", 1, 3)]
    + [("X", "X", 1, 1), ("X", "Y", 1, 2), ("Z", "Z", 3, 1)],
    raw_matches=[
        match("B", "A", 0, 0),
        match("C", "B", 1, 0),
        match("Y", "X", 1, 1),
        match("Z", None, 1, 0),
    ],
)

# Hours from the start of the season to New Year.
_HOURS_TO_NEW_YEAR = 153 * 24
register_example(
    "standings_as_published",
    "team points goals_for rank",
    [("A", 3, 1, 1), ("E", 0, None, 2), ("F", 0, None, 3), ("B", 0, 0, 4)],
    result_feed=[
        update(1, 1, "A", "B", 1, 0),
        update(2, 2, "A", "B", 0, 5)
        | {"received_at": hours_after_kick_off(_HOURS_TO_NEW_YEAR + 1)},
        update(3, _HOURS_TO_NEW_YEAR + 1, "C", "D", 1, 0)
        | {"received_at": hours_after_kick_off(1)},
        update(4, _HOURS_TO_NEW_YEAR, "E", "F"),
    ],
)

# A's results in date order are W W L W W, followed by a draw and a win on the same day.
STREAK_MATCHES = [
    *(match("A", "B", 1, 0, f"{day}/8/24") for day in (1, 2, 4)),
    match("A", "B", 0, 1, "3/8/24"),
    match("B", "A", 0, 1, "5/8/24", season="2526"),
    match("A", "B", 2, 2, "15/8/24"),
    match("A", "B", 3, 0, "15/8/24"),
    *UNFINISHED_MATCHES,
]
register_example(
    "pre_match_form",
    "match_date prior_matches form_before points_before goals_for_before goals_against_before rest_days",
    [
        (august_date(1), 0, "", 0, 0, 0, None),
        (august_date(15), 5, "WWLWW", 12, 4, 1, 10),
    ]
    + [(august_date(16), 5, "WDWWL", 10, 7, 3, 1)],
    where="team = 'A' AND day(match_date) NOT BETWEEN 2 AND 5",
    match_archive=[*STREAK_MATCHES, match("A", "C", 0, 0, "16/8/24")],
)
register_example(
    "team_streaks",
    "team longest_winning winning_from winning_to longest_unbeaten longest_losing "
    "current_result current_length",
    [
        ("A", 2, august_date(1), august_date(2), 4, 1, "W", 1),
        ("B", 1, august_date(3), august_date(3), 1, 2, "L", 1),
    ]
    + [(team, 0, None, None, 2, 0, "D", 2) for team in "XY"],
    match_archive=STREAK_MATCHES + [match("X", "Y", 0, 0)] * 2,
)

register_example(
    "head_to_head_records",
    "team_a team_b meetings a_wins draws b_wins a_goals b_goals leagues first_met last_met",
    [("Z", "a", 3, 1, 1, 1, 3, 2, 2, august_date(1), august_date(9))],
    match_archive=[
        match("a", "Z", 0, 1, "1/8/24"),
        match("Z", "a", 2, 2, "9/8/24", "L2"),
        match("Z", "a", 0, 0, ftr="A"),
        *UNFINISHED_MATCHES,
    ],
)

register_example(
    "division_moves",
    "team from_season to_season from_tier to_tier move ppm_before ppm_after",
    [
        ("A", "9900", "0001", 2, 1, "promoted", 3.0, 1.0),
        ("C", "9900", "0001", 1, 2, "relegated", 0.0, 0.0),
    ],
    leagues=[league("T1", "W", 1), league("T2", "W", 2), league("X", "W")],
    match_archive=[
        match("A", "B", 1, 0, league="T2", season="9900"),
        match("C", "D", 0, 1, league="T1", season="9900"),
        match("A", "D", 0, 0, league="T1", season="0001"),
        match("A", "C", 1, 0, league="T2", season="0001"),
        match("B", "E", 1, 0, league="X", season="0001"),
        match("B", "E", 1, 0, league="T1", season="0102"),
    ],
)

register_example(
    "goals_rollup",
    "level country league season matches teams avg_goals home_win_pct draw_pct",
    [
        ("league_season", "W", "L1", "2425", 1, 2, 3.0, 100.0, 0.0),
        ("league", "W", "L1", None, 1, 2, 3.0, 100.0, 0.0),
        ("country", "W", None, None, 1, 2, 3.0, 100.0, 0.0),
        ("league_season", None, "L2", "2425", 3, 2, 0.0, 0.0, 100.0),
        ("league", None, "L2", None, 3, 2, 0.0, 0.0, 100.0),
        ("country", None, None, None, 3, 2, 0.0, 0.0, 100.0),
        ("season", None, None, "2425", 4, 3, 0.75, 25.0, 75.0),
        ("all", None, None, None, 4, 3, 0.75, 25.0, 75.0),
    ],
    leagues=[league("L1", "W")],
    match_archive=[
        match("A", "B", 2, 1),
        *[match("A", "C", 0, 0, league="L2")] * 3,
        *UNFINISHED_MATCHES,
    ],
)

register_example(
    "scoreline_distribution",
    "home_goals away_goals matches share frequency_rank cumulative_share",
    [(2, 1, 2, 0.5, 1, 0.5), (1, 2, 1, 0.25, 2, 0.75), (10, 0, 1, 0.25, 3, 1.0)],
    match_archive=[
        match("A", "B", *score) for score in [(10, 0), (2, 1), (2.0, 1), (1, 2)]
    ]
    + UNFINISHED_MATCHES,
)

register_example(
    "fixture_congestion",
    "home_load away_load matches home_wins draws away_wins avg_goals",
    [(0, 0, 3, 2, 0, 1, 2.0), (1, 0, 1, 0, 1, 0, 0.0)],
    match_archive=[match("A", "B", 1, 0, "1/8/24")] * 2
    + [
        match("A", "C", 0, 0, "15/8/24"),
        match("B", "D", 1, 3, "16/8/24"),
        *UNFINISHED_MATCHES,
    ],
)

register_example(
    "stream_ingest_feed",
    "update_id withdrawn home_goals status",
    [
        (1, False, 2, "ok"),
        (2, True, None, "ok"),
        (3, False, None, "no_team"),
        (4, False, None, "bad_date"),
    ]
    + [(5, False, 1, "bad_goals")],
    result_feed=[
        *[update(1, 1, "A", "B", fthg="2.5")] * 2,
        update(2, 1, "A", "B", withdrawn=True),
        update(3, 1, None, "B", date="x"),
        update(4, 1, "A", "B", date="31/4/24", fthg="x"),
        update(5, 1, "A", "B", fthg="1", ftag=""),
    ],
)

register_example(
    "stream_goals_trend",
    "week avg_goals total_goals matches",
    [
        ("2024-07-29/2024-08-04", 2.5, 5, 2),
        ("2024-08-05/2024-08-11", None, 0, 0),
        ("NaT", 2.0, 2, 1),
    ],
    result_feed=[
        update(2, 1, "A", "B", 4, 0, "4/8/24"),
        update(1, 1, "A", "B", 9, 0, "4/8/24"),
        update(3, 1, "C", "D", 1, 0, "29/7/24"),
        update(4, 1, "A", "B", date="5/8/24"),
        update(5, 1, "A", "B", 1, 1, "soon"),
        update(7, 1, "A", "B", 1, 1, "12/8/24"),
        update(6, 2, "A", "B", date="12/8/24", withdrawn=True),
        update(8, 1, "A", "B", 1, 1, None),
    ],
)

register_example(
    "stream_upsets",
    "update_id winner loser winner_odds",
    [(1, "A", "X", 5.0), (4, "X", "C", 7.0)],
    raw_matches=[
        match("A", "X", bk1h=5.0, bk2h=1.0),
        match("B", "X", bk1h=9.0),
        match("B", "X", bk2h=4.99),
        match("C", "X", bk1h=6.0, bk1a=7.0),
        match("D", "X", bk1h=math.inf),
    ],
    result_feed=[
        update(update_id, 1, team, "X", 1, 0) for update_id, team in enumerate("DABC")
    ]
    + [update(4, 1, "C", "X", 0, 1)],
)

register_example(
    "stream_feed_lateness",
    "published_day updates redeliveries late_updates avg_delay_seconds max_delay_seconds",
    [(august_date(1), 3, 1, 1, 3600.0, 7200.0), (august_date(2), 1, 0, 0, 0.0, 0.0)],
    result_feed=[
        *[update(1, 0, "A", "B") | {"received_at": hours_after_kick_off(1)}] * 2,
        update(2, 23, None, None) | {"received_at": hours_after_kick_off(25)},
        update(3, 5, "A", "B", withdrawn=True)
        | {"received_at": hours_after_kick_off(4)},
        update(4, 24, "A", "B"),
    ],
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all examples concurrently and yield their futures, keyed by query name."""

    def run_example(query, data_dir):
        tables, where, columns, _ = EXAMPLES[query]
        result_df = discover_queries()[query](spark, write_tables(data_dir, **tables))
        return result_df.filter(where).select(columns).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_example, query, tmp_path_factory.mktemp(query))
            for query in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert_rows(outcomes[name].result(), EXAMPLES[name][-1])
