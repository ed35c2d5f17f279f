"""Tests for connected components and ratings against reference solutions, covering in-task and join-based solvers."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_sql, assert_rows, query_finished_sides
from tests.tables import day_text, match, write_tables
from touchline.concurrency import map_concurrently
from touchline.models import elo
from touchline.operators import graph_tasks
from touchline.plans.analysis.queries import competition_groups
from touchline.plans.modelling.queries import (
    elo_ratings,
    schedule_adjusted_ratings,
    win_graph_rank,
)
from touchline.session import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF


def build_league_matrices(data_dir, table_name):
    """Yield each league with its teams and their pairwise match count and win count matrices."""
    team_matches = query_finished_sides(
        data_dir, table_name, "league, team, opponent, win", "ORDER BY league"
    )
    for league, rows in itertools.groupby(team_matches, lambda row: row[0]):
        _, teams, opponents, wins = zip(*rows, strict=True)
        team_index = {name: i for i, name in enumerate(set(teams))}
        indices = [team_index[name] for name in teams], [
            team_index[name] for name in opponents
        ]
        match_matrix, win_matrix = np.zeros((2, len(team_index), len(team_index)), int)
        np.add.at(match_matrix, indices, 1)
        np.add.at(win_matrix, indices, wins)
        yield league, list(team_index), match_matrix, win_matrix


def solved_schedule_ratings(data_dir):
    for league, teams, match_matrix, win_matrix in build_league_matrices(
        data_dir, "raw_matches"
    ):
        matches, wins, losses = (
            match_matrix.sum(1),
            win_matrix.sum(1),
            win_matrix.sum(0),
        )
        ratings = np.linalg.solve(
            np.diag(2 + matches) - match_matrix, 1 + (wins - losses) / 2
        )
        yield from zip(
            itertools.repeat(league),
            teams,
            *(column.tolist() for column in (matches, wins, losses, ratings)),
        )


def solved_page_ranks(data_dir):
    for league, teams, _, win_matrix in build_league_matrices(
        data_dir, "match_archive"
    ):
        transition_matrix = np.where(
            win_matrix.sum(0) > 0,
            win_matrix / np.maximum(win_matrix.sum(0), 1),
            1 / len(teams),
        )
        scores = np.linalg.solve(
            np.eye(len(teams)) - 0.85 * transition_matrix, np.full(len(teams), 0.15)
        )
        yield from zip(
            itertools.repeat(league), teams, win_matrix.sum(1).tolist(), scores.tolist()
        )


def replayed_elo(data_dir):
    sql_suffix = (
        "JOIN leagues USING (league_code) WHERE country IS NOT NULL ORDER BY match_date"
    )
    team_matches = query_finished_sides(
        data_dir,
        "match_archive",
        "match_date, country, team, opponent, win + draw / 2",
        sql_suffix,
    )
    rating = defaultdict(lambda: 1500.0)
    history = defaultdict(list)
    match_counts = Counter()
    for _, daily_matches in itertools.groupby(team_matches, lambda row: row[0]):
        deltas = defaultdict(float)
        for _, country, team, opponent, score in daily_matches:
            deltas[country, team] += 20 * (
                score
                - 1
                / (
                    1
                    + 10 ** ((rating[country, opponent] - rating[country, team]) / 400)
                )
            )
            match_counts[country, team] += 1
        for club, delta in deltas.items():
            rating[club] += delta
            history[club].append(rating[club])
    return [
        (*club, match_counts[club], ratings[-1], max(ratings))
        for club, ratings in history.items()
    ]


RATING_CASES = [
    (schedule_adjusted_ratings, solved_schedule_ratings),
    (win_graph_rank, solved_page_ranks),
    (elo_ratings, replayed_elo),
]


@pytest.mark.parametrize(("query", "solved"), RATING_CASES)
def test_ratings_match_reference_solution(result, data_dir, query, solved):
    assert_rows(result, solved(data_dir), tolerance=1e-8)


def test_oversized_component_falls_back_to_joins(spark, tmp_path):
    rng = random.Random(1)
    fixtures = [
        *itertools.permutations("ABCDEF", 2),
        ("A", "Newcomer"),
        ("X", "Y"),
        ("Y", "Z"),
    ]
    days = [rng.randrange(6) if i % 2 else 3 for i in range(len(fixtures))]
    rows = [
        match(*teams, rng.randrange(3), rng.randrange(3), day_text(day))
        for teams, day in zip(fixtures, days, strict=True)
    ]
    rows.append(match("A", "B", 1, 0, league="L2"))
    leagues = [
        {"league_code": name, "league": name, "country": name} for name in ("L1", "L2")
    ]
    data_dir = write_tables(
        tmp_path, raw_matches=rows, match_archive=rows, leagues=leagues
    )
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "5")
    session.conf.set(TASK_ROWS_CONF, "20")
    results = map_concurrently(
        session,
        lambda query: query(session, data_dir),
        [query for query, _ in RATING_CASES],
    )
    for result, (_, reference_fn) in zip(results, RATING_CASES, strict=True):
        assert_rows(result, reference_fn(data_dir), tolerance=1e-8)


def test_elo_carries_over_when_groups_change_between_seasons(spark, tmp_path):
    rng = random.Random(2)
    groups_by_year = {
        "01": ["AB"],
        "02": ["BI"],
        "03": ["ABC", "DEF", "GHI"],
        "04": ["ADG", "BEH", "CFI"],
    }
    rows = [
        match(*teams, rng.randrange(3), rng.randrange(3), f"{day}/9/{year}")
        for year, groups in groups_by_year.items()
        for group in groups
        for day, teams in enumerate(itertools.permutations(group, 2), 1)
    ]
    leagues = [{"league_code": "L1", "league": "L1", "country": "Woodland"}]
    data_dir = write_tables(tmp_path, match_archive=rows, leagues=leagues)
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "15")
    session.conf.set(TASK_ROWS_CONF, "20")
    assert_rows(elo_ratings(session, data_dir), replayed_elo(data_dir), tolerance=1e-8)


def test_connected_season_is_parallelized_within_each_week(
    spark, tmp_path, monkeypatch
):
    rng, rows = random.Random(3), []
    for week in range(3):
        for home in range(0, 24, 2):
            teams = f"T{home}", f"T{(home + 2 * week + 1) % 24}"
            rows.append(
                match(
                    *teams,
                    rng.randrange(3),
                    rng.randrange(3),
                    day_text(7 * week + home % 3),
                )
            )
    leagues = [{"league_code": "L1", "league": "L1", "country": "Woodland"}]
    data_dir = write_tables(tmp_path, match_archive=rows, leagues=leagues)
    session = spark.newSession()
    original_replay = elo._replay
    partition_counts = []
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    session.conf.set(TASK_ROWS_CONF, "20")

    def replay_spy(matches_df):
        partition_counts.append(
            original_replay(matches_df).select(spark_partition_id()).distinct().count()
        )
        return original_replay(matches_df)

    monkeypatch.setattr(elo, "_replay", replay_spy)
    assert_rows(elo_ratings(session, data_dir), replayed_elo(data_dir), tolerance=1e-8)
    assert [count > 3 for count in partition_counts if count] == [True] * 3


@pytest.mark.parametrize("hot_key_rows", [20, 10_000])
def test_connected_components_handle_long_chains_and_hubs(
    spark, tmp_path, hot_key_rows
):
    chain = [
        match(f"Link {i:03d}", f"Link {i + 1:03d}") for i in range(150) if i != 100
    ]
    hub = [match(f"Spoke {i}", "Hub") for i in range(60)]
    disconnected = [
        match("Alone", None),
        match("Mirror", "Mirror"),
        match("Link 100", "Link 101", league="L2"),
    ]
    data_dir = write_tables(tmp_path, raw_matches=chain + hub + disconnected)
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, hot_key_rows)
    assert_matches_sql(
        competition_groups(session, data_dir), "competition_groups", data_dir
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 7, 100])
def test_rebatching_never_splits_a_component(monkeypatch, batch_rows):
    monkeypatch.setattr(graph_tasks, "BUNDLE_ROWS", 4)
    component_sizes = [4, 4, 1, 13, 2, 4]
    edges = pa.table({"part": np.repeat(range(len(component_sizes)), component_sizes)})
    batches = list(
        graph_tasks.in_bundles(
            lambda table: table.combine_chunks(), iter(edges.to_batches(batch_rows))
        )
    )
    assert [
        size
        for batch in batches
        for size in Counter(batch["part"].to_pylist()).values()
    ] == component_sizes
    assert max(map(len, batches)) <= 4 + batch_rows + max(component_sizes)
