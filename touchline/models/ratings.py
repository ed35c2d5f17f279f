"""Opponent-adjusted Colley and PageRank ratings. Both take one row per side of each finished match."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from touchline.functions.arithmetic import sums
from touchline.models import rating_tasks
from touchline.operators.graph import (
    OPPONENT_KEY,
    TEAM,
    partition_graph,
    map_graph_partitions,
    with_opponent_sum,
)
from touchline.operators.skew import find_hot_keys, join_on, with_group_totals
from touchline.sources.scratch import checkpointed

DAMPING = 0.85
TOLERANCE = 1e-10


def _results_by_opponent(sides: DataFrame) -> DataFrame:
    pairs = sides.groupBy(col("league").alias("graph"), "team", "opponent")
    return checkpointed(
        pairs.agg(
            count("*").alias("matches"),
            F.sum("win").alias("wins"),
            F.sum("loss").alias("losses"),
        )
    )


def _aggregate_team_records(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*TEAM).agg(*sums("matches", "wins", "losses"))


def schedule_adjusted_ratings(
    sides: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute Colley ratings to within ``tolerance`` by solving, for every team in a league::

    (2 + matches) * rating - sum of opponent ratings over its matches = 1 + (wins - losses) / 2
    """
    edges = _results_by_opponent(sides)
    small, oversized = partition_graph(edges)
    ratings = map_graph_partitions(
        small,
        partial(rating_tasks.solve_schedule, tolerance=tolerance),
        "rating double",
    )
    if oversized is not None:
        ratings = ratings.union(_solve_schedule_by_joins(oversized, tolerance))
    return join_on(_aggregate_team_records(edges), ratings, TEAM).withColumnRenamed(
        "graph", "league"
    )


def _solve_schedule_by_joins(edges: DataFrame, tolerance: float) -> DataFrame:
    """Run conjugate gradients with one join and only three scalars sent to the driver per iteration."""
    hot_keys = find_hot_keys(edges, OPPONENT_KEY)
    rating = col("rating")
    residual = col("residual")
    direction = col("direction")
    diagonal = 2 + col("matches")
    matvec = diagonal * direction - col("opponent_sum")
    initial = {
        "rating": lit(0.5),
        "residual": (col("wins") - col("losses")) / 2,
        "direction": lit(0.0),
    }
    teams = _aggregate_team_records(edges).withColumns(initial).drop("wins", "losses")
    previous_rho = 1.0
    while True:
        max_residual, rho = teams.agg(
            F.max(F.abs(residual)), F.sum(residual * residual / diagonal)
        ).first()
        if max_residual <= tolerance:
            return teams.select(*TEAM, "rating")
        teams = teams.withColumn(
            "direction", residual / diagonal + rho / previous_rho * direction
        )
        teams = with_opponent_sum(teams, edges, "matches", "direction", hot_keys)
        step = rho / teams.agg(F.sum(direction * matvec)).first()[0]
        teams = teams.withColumns(
            {"rating": rating + step * direction, "residual": residual - step * matvec}
        )
        previous_rho = rho


def win_graph_rank(
    sides: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank on each league's loser-to-winner graph, normalised to a league mean of 1.

    Teleportation and the mass of dangling nodes (unbeaten teams) are both distributed uniformly, so they
    only scale the result. PageRank is thus proportional to *prestige*: 1 plus ``damping`` times the
    contributions from beaten opponents, which can be computed independently per connected component.
    """
    edges = _results_by_opponent(sides)
    small, oversized = partition_graph(edges)
    solve = partial(rating_tasks.solve_prestige, damping=damping, tolerance=tolerance)
    prestige = map_graph_partitions(small, solve, "prestige double")
    if oversized is not None:
        prestige = prestige.union(
            _solve_pagerank_by_joins(oversized, damping, tolerance)
        )
    teams = checkpointed(
        join_on(_aggregate_team_records(edges), prestige, TEAM).withColumnRenamed(
            "graph", "league"
        )
    )
    with_mean = with_group_totals(teams, ["league"], avg("prestige").alias("mean"))
    return with_mean.select(
        "league", "team", "wins", (col("prestige") / col("mean")).alias("score")
    )


def _solve_pagerank_by_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    hot_keys = find_hot_keys(edges, OPPONENT_KEY)
    prestige = col("prestige")
    updated = 1 + damping * col("opponent_sum")
    # Total mass converges slowest, so use an initial value whose total is exact if no team is unbeaten.
    teams = _aggregate_team_records(edges).select(
        *TEAM, "losses", lit(1 / (1 - damping)).alias("prestige")
    )
    while True:
        teams = with_opponent_sum(
            teams, edges, "wins", prestige / greatest("losses", lit(1)), hot_keys
        )
        max_relative_change = teams.agg(
            F.max(F.abs(updated - prestige) / updated)
        ).first()[0]
        teams = teams.withColumn("prestige", updated)
        if max_relative_change <= tolerance:
            return teams.select(*TEAM, "prestige")
