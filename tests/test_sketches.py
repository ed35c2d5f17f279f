"""Sketch estimates stay within their error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.compare import run_duckdb, query_finished_sides, collect_rows
from touchline.jobs.archive import SKETCH_TABLE, publish_season_sketches
from touchline.operators.sketches import distinct_estimates
from touchline.plans.analysis.queries import (
    approx_distinct_teams,
    approx_points_quartiles,
)


@pytest.mark.parametrize("query", [approx_distinct_teams])
def test_approx_distinct_counts_are_within_error_bounds(result, data_dir):
    pairs = defaultdict(list)
    for season, *pair in collect_rows(
        run_duckdb(data_dir, "SELECT season, hometeam, awayteam FROM match_archive")
    ):
        pairs[season].append(tuple(pair))
        pairs[None].append(tuple(pair))
    estimates = {season: metrics for season, *metrics in collect_rows(result)}
    assert estimates.keys() == pairs.keys()
    for season, (n_rows, n_teams, n_pairings) in estimates.items():
        assert n_rows == len(pairs[season])
        assert n_teams == pytest.approx(
            len({name for pair in pairs[season] for name in pair} - {None}),
            rel=0.05,
            abs=2,
        )
        assert n_pairings == pytest.approx(
            len({pair for pair in pairs[season] if None not in pair}), rel=0.05, abs=2
        )


def test_stored_sketches_are_compact_and_merge_across_seasons(spark, target):
    for season, start_id in (
        ("2122", 0),
        ("2223", 100_000),
        ("2324", 999),
        ("2324", 150_000),
    ):
        team_col = col("id").cast("string")
        matches_df = spark.range(start_id, start_id + 200_000).withColumns(
            {"season": lit(season), "hometeam": team_col, "awayteam": team_col}
        )
        sketches_df = publish_season_sketches(matches_df, target).read(SKETCH_TABLE)
    assert sketches_df.agg(F.max(length("teams"))).first()[0] < 17_000
    totals = (
        distinct_estimates(sketches_df.filter("season > '2122'"))
        .filter("season IS NULL")
        .first()
    )
    assert (totals.n_rows, totals.teams) == (400_000, pytest.approx(250_000, rel=0.05))


@pytest.mark.parametrize("query", [approx_points_quartiles])
def test_approx_quartiles_are_within_error_bounds(result, data_dir):
    values = defaultdict(list)
    sql_clauses = (
        "GROUP BY season, league, team HAVING count(*) >= 5 ORDER BY avg(points)"
    )
    for season, value in query_finished_sides(
        data_dir, "match_archive", "season, avg(points)", sql_clauses
    ):
        values[season].append(value)
        values[None].append(value)
    estimates = {season: metrics for season, *metrics in collect_rows(result)}
    assert estimates.keys() == values.keys()
    for season, (n, *quartiles) in estimates.items():
        assert n == len(values[season])
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n) + 1, n)
            assert (
                values[season][min_rank - 1] <= estimate <= values[season][max_rank - 1]
            )
