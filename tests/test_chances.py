"""Tests that compare simulated season outcome probabilities with an exhaustive enumeration."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_rows, collect_rows
from tests.tables import create_df, match
from touchline.models import chances
from touchline.operators.staging import finished_matches, team_matches
from touchline.plans.modelling.queries import season_outcome_chances

SCORES = [
    "AB10",
    "AB10",
    "BC11",
    "CD20",
    "DE01",
    "EF22",
    "FA30",
    "AC00",
    "CA00",
    "BE21",
]
POINTS = {"H": (3, 0), "D": (1, 1), "A": (0, 3)}


def compute_exact_chances(rows):
    points = Counter()
    goal_difference = Counter()
    goals_for = Counter()
    for row in rows:
        goals = int(row["fthg"]), int(row["ftag"])
        for side, team in enumerate((row["hometeam"], row["awayteam"])):
            points[team] += POINTS[row["ftr"]][side]
            goals_for[team] += goals[side]
            goal_difference[team] += goals[side] - goals[1 - side]
    played = {(row["hometeam"], row["awayteam"]) for row in rows}
    remaining = sorted({(away, home) for home, away in played} - played)

    def estimate_probability(home, away, result):
        past_results = [row["ftr"] for row in rows if row["hometeam"] == home]
        past_results += [row["ftr"] for row in rows if row["awayteam"] == away]
        return (1 + past_results.count(result)) / (3 + len(past_results))

    metrics = defaultdict(lambda: [0.0] * 4)
    for results in itertools.product(POINTS, repeat=len(remaining)):
        final_points = points.copy()
        for teams, result in zip(remaining, results, strict=True):
            final_points.update(dict(zip(teams, POINTS[result], strict=True)))
        weight = math.prod(
            estimate_probability(*teams, result)
            for teams, result in zip(remaining, results, strict=True)
        )
        standings = sorted(
            final_points,
            key=lambda team: (
                -final_points[team],
                -goal_difference[team],
                -goals_for[team],
                team,
            ),
        )
        for rank, team in enumerate(standings, 1):
            for i, value in enumerate(
                [
                    final_points[team],
                    rank == 1,
                    rank <= 4,
                    rank > max(4, len(standings) - 3),
                ]
            ):
                metrics[team][i] += weight * value
    return {
        team: (points[team], sum(team in pair for pair in remaining), *metrics[team])
        for team in points
    }


def test_simulation_approximates_exact_probabilities_regardless_of_block_size(spark):
    rows = [
        match(home, away, int(home_goals), int(away_goals))
        for home, away, home_goals, away_goals in SCORES
    ]
    team_matches_df = team_matches(
        finished_matches(create_df(spark, "raw_matches", rows))
    )
    exact = compute_exact_chances(rows)
    estimates = collect_rows(chances.simulate_season_outcomes(team_matches_df))
    assert len(estimates) == len(exact)
    for _, team, *metrics in estimates:
        assert metrics[:3] == pytest.approx(exact[team][:3])
        assert metrics[3:] == pytest.approx(exact[team][3:], abs=0.04)
        assert all(
            expected or not actual
            for actual, expected in zip(metrics, exact[team], strict=True)
        )
    assert_rows(
        chances.simulate_season_outcomes(team_matches_df, block_teams=2), estimates
    )


@pytest.mark.parametrize("query", [season_outcome_chances])
def test_probabilities_sum_to_zone_sizes_per_league(result):
    totals_df = result.groupBy("league").agg(count("*"), *map(F.sum, chances.ZONES))
    for _, team_count, *zone_totals in collect_rows(totals_df):
        assert zone_totals == pytest.approx(
            [1, min(team_count, 4), min(max(team_count - 4, 0), 3)]
        )


def test_only_teams_and_remaining_matches_are_checkpointed(spark, monkeypatch):
    original_checkpointed = chances.checkpointed
    row_counts = []
    monkeypatch.setattr(
        chances,
        "checkpointed",
        lambda df: row_counts.append(df.count()) or original_checkpointed(df),
    )
    rows = [
        match(home, away, 1, 0)
        for home, away in itertools.permutations("ABCDEFGHIJKL", 2)
    ][1:]
    team_matches_df = team_matches(
        finished_matches(create_df(spark, "raw_matches", rows))
    )
    remaining_df = chances.simulate_season_outcomes(team_matches_df).filter(
        "matches_due > 0"
    )
    assert_rows(remaining_df.select("team", "matches_due"), [("A", 1), ("B", 1)])
    assert max(row_counts) <= 12 * len(chances.ZONES)
