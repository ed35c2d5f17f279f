"""Graph operators with teams as vertices and matches as edges.

Edges have non-null ``graph`` (such as the league), ``team`` and ``opponent`` columns, and every edge is
present in both directions. Nearly all graphs are tiny, and join-based iteration would cost a shuffle per
step, so each is processed within a single task. Large graphs are first split into connected components,
and only components too large for one task use join-based iteration.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from touchline.operators import graph_tasks
from touchline.operators.marts import rank_standings, standings_totals
from touchline.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from touchline.session import shuffle_partition_count, task_rows
from touchline.sources.scratch import checkpointed

# Key columns for the source and destination vertices of an edge.
TEAM = ["graph", "team"]
OPPONENT_KEY = ["graph", "opponent"]


class GraphPartitions(NamedTuple):
    """Edges split by whether their graph partition (``part``) fits in one task. No edge crosses partitions."""

    small: DataFrame
    oversized: DataFrame | None


def map_graph_partitions(
    edges: DataFrame, func: Callable[[pa.Table], pa.Table], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete graph partitions.

    ``func`` must return ``graph``, ``team`` and the columns declared in ``result_ddl``.
    """
    sorted_edges = edges.repartition(
        shuffle_partition_count(edges.sparkSession), "part"
    ).sortWithinPartitions("part")
    return sorted_edges.mapInArrow(
        partial(graph_tasks.in_bundles, func),
        f"graph string, team string, {result_ddl}",
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``graph`` and ``team`` with its ``component``, named after a representative member.

    ``edges`` should already be materialized. A hot graph is contracted until it is small: each team merges
    into the vertex with the lowest seeded hash among itself and its neighbours. Each round removes a constant
    fraction of the vertices for any graph topology, and collapses a round robin in one step
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def label_small_graphs(small_edges: DataFrame) -> DataFrame:
        partitioned = small_edges.select(
            *TEAM, "opponent", xxhash64("graph").alias("part")
        )
        return map_graph_partitions(
            partitioned, graph_tasks.label_components, "component string"
        )

    hot_keys = find_hot_keys(edges, ["graph"])
    if not hot_keys:
        return label_small_graphs(edges)
    small_edges, hot_edges = hot_keys.separate(edges.select(*TEAM, "opponent"))

    def hash_priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("lot"), col(column).alias("name")
        )

    leader = F.min(least(hash_priority("team"), hash_priority("opponent")))["name"]
    leaders = checkpointed(
        hot_edges.groupBy(*TEAM).agg(leader.alias("leader"), count("*").alias("degree"))
    )
    hot_teams = find_hot_keys(leaders, TEAM, weight="degree")
    contracted = hot_edges
    for _ in ("team", "opponent"):
        # Relabel one endpoint and reverse the edge, so the second pass relabels the other endpoint.
        relabelled = salted_join(contracted, leaders, TEAM, hot=hot_teams).select(
            "graph", "opponent", "leader"
        )
        contracted = relabelled.toDF(*TEAM, "opponent")
    remaining_edges = checkpointed(
        contracted.filter(col("team") != col("opponent")).distinct()
    )
    leader_components = connected_components(
        remaining_edges, seed + 1
    ).withColumnRenamed("team", "leader")
    labelled = salted_join(leaders, leader_components, ["graph", "leader"], "left")
    return label_small_graphs(small_edges).union(
        labelled.select(*TEAM, coalesce("component", "leader"))
    )


def partition_graph(edges: DataFrame) -> GraphPartitions:
    """Partition materialized edges by graph, or by connected component for hot graphs."""
    hot_keys = find_hot_keys(edges, ["graph"])
    small_edges, hot_edges = (
        df.withColumn("part", xxhash64("graph")) for df in hot_keys.separate(edges)
    )
    if not hot_keys:
        return GraphPartitions(small_edges, None)
    edge_counts = checkpointed(hot_edges.groupBy(*TEAM, "opponent").count())
    degrees = edge_counts.groupBy(*TEAM).agg(F.sum("count").alias("degree"))
    teams = checkpointed(connected_components(edge_counts).join(degrees, TEAM))
    fits_in_task = (F.sum("degree") <= task_rows(edges.sparkSession)).alias("fits")
    flagged = with_group_totals(
        teams.withColumn("part", xxhash64("graph", "component")), ["part"], fits_in_task
    )
    hot_teams = find_hot_keys(teams, TEAM, weight="degree")

    def get_edges(members: DataFrame) -> DataFrame:
        return salted_join(
            hot_edges.drop("part"), members.select(*TEAM, "part"), TEAM, hot=hot_teams
        )

    oversized_members = flagged.filter("NOT fits")
    oversized_edges = (
        None
        if oversized_members.isEmpty()
        else checkpointed(get_edges(oversized_members))
    )
    return GraphPartitions(
        small_edges.unionByName(get_edges(flagged.filter("fits"))), oversized_edges
    )


def with_opponent_sum(
    teams: DataFrame,
    edges: DataFrame,
    weight: Column | str,
    value: Column | str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Run one join-based iteration: add ``opponent_sum`` and checkpoint the result.

    ``opponent_sum`` is the sum, over a team's edges, of the edge's ``weight`` times the opponent's ``value``.
    ``hot_keys`` are the edges' hot keys on ``OPPONENT_KEY``. Non-key columns of ``teams`` must be numeric.
    """
    opponent_values = teams.select("graph", "team", value).toDF(*OPPONENT_KEY, "value")
    weighted_edges = edges.select(*TEAM, "opponent", weight).toDF(
        *TEAM, "opponent", "weight"
    )
    contributions = salted_join(
        weighted_edges, opponent_values, OPPONENT_KEY, hot=hot_keys
    ).select(*TEAM, (col("weight") * col("value")).alias("opponent_sum"))
    # Union the team rows into the same aggregation to avoid a second join.
    unioned = teams.drop("opponent_sum").unionByName(
        contributions, allowMissingColumns=True
    )
    return checkpointed(
        unioned.groupBy(*TEAM).agg(
            *(F.sum(c).alias(c) for c in unioned.columns if c not in TEAM)
        )
    )


def competition_groups(sides: DataFrame) -> DataFrame:
    """Assign each non-null team to a group: its connected component in the league's match graph."""
    opponent = coalesce("opponent", "team").alias("opponent")
    edges = sides.filter(col("team").isNotNull()).select(
        col("league").alias("graph"), "team", opponent
    )
    teams = checkpointed(
        connected_components(checkpointed(edges.distinct())).withColumnRenamed(
            "graph", "league"
        )
    )
    group_key = ["league", "component"]
    groups = teams.groupBy(*group_key).agg(
        F.min("team").alias("group_team"), count("*").alias("group_size")
    )
    groups_with_counts = with_group_totals(
        groups, ["league"], count("*").alias("league_groups")
    )
    return salted_join(teams, groups_with_counts, group_key).drop("component")


def group_standings(sides: DataFrame) -> DataFrame:
    """Build standings for each of the ``competition_groups``, since ranks are not comparable across groups."""
    groups = competition_groups(sides).select("league", "team", "group_team")
    return rank_standings(
        groups.join(standings_totals(sides), ["league", "team"]),
        ["league", "group_team"],
    )
