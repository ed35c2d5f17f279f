"""Playing style similarity and clustering, using the five comparison rates as features."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)

from touchline.models.neighbours import find_nearest_neighbours
from touchline.operators.marts import MIN_MATCHES_FOR_AVERAGE
from touchline.operators.ordering import top_n_per_group
from touchline.operators.reports import comparison_rates, team_stats
from touchline.operators.skew import salted_join
from touchline.sources.scratch import checkpointed

NUM_SIMILAR_TEAMS = 5
NUM_STYLE_CLUSTERS = 6


class StyleClusters(NamedTuple):
    """Team ``cluster`` assignments, and each cluster's size and mean rates."""

    teams: DataFrame
    centres: DataFrame


def team_profiles(sides: DataFrame) -> DataFrame:
    """Compute the five rates and their z-scores (``point``) for each team with enough finished matches."""
    rates = comparison_rates()
    eligible_teams = team_stats(sides, ["league"]).filter(
        col("matches") >= MIN_MATCHES_FOR_AVERAGE
    )
    teams = checkpointed(
        eligible_teams.withColumns(rates).select("league", "team", *rates)
    )
    rate_stats = teams.agg(
        *(struct(avg(rate), stddev_pop(rate)) for rate in rates)
    ).first()
    z_scores = (
        (col(rate) - mean) / stddev if stddev else lit(0.0)
        for rate, (mean, stddev) in zip(rates, rate_stats, strict=True)
    )
    return teams.withColumn("point", array(*z_scores))


def similar_teams(profiles: DataFrame, n: int = NUM_SIMILAR_TEAMS) -> DataFrame:
    """Find each team's exact ``n`` nearest neighbours across all leagues, excluding the team itself.

    Teams with identical rates are deduplicated to one point for the search. They are equidistant from
    any other team, so only the first ``n + 1`` are needed as candidates.
    """
    team = struct("league", "team")
    representatives = top_n_per_group(
        profiles, ["point"], ["league", "team"], n + 1, "place"
    )
    points = checkpointed(
        representatives.groupBy("point").agg(collect_list(team).alias("teams"))
    )
    candidates = find_nearest_neighbours(points, n + 1, "teams").select(
        "point", "distance", explode("teams").alias("other")
    )
    closest = F.slice(sort_array(collect_list(struct("distance", "other"))), 1, n + 1)
    top_candidates = candidates.groupBy("point").agg(closest.alias("closest"))
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["other"] != team), 1, n
    )
    return (
        salted_join(profiles, top_candidates, ["point"])
        .select("league", "team", posexplode(neighbours).alias("place", "offer"))
        .select(
            "league",
            "team",
            (col("place") + 1).alias("position"),
            col("offer.other.league").alias("similar_league"),
            col("offer.other.team").alias("similar_team"),
            "offer.distance",
        )
    )


def style_clusters(
    profiles: DataFrame, k: int = NUM_STYLE_CLUSTERS, seed: int = 0
) -> StyleClusters:
    """Cluster teams into at most ``k`` styles using k-means on their standardised rates."""
    rates = list(comparison_rates())
    # K-means needs two distinct points. If all teams have identical rates, every z-score is zero.
    if profiles.filter(exists("point", lambda z_score: z_score != 0)).isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(col("point")))
        clustered = (
            KMeans(k=k, seed=seed, tol=1e-3, predictionCol="cluster")
            .fit(vectors)
            .transform(vectors)
        )
    teams = clustered.select("league", "team", *rates, "cluster")
    centres = teams.groupBy("cluster").agg(
        count("*").alias("teams"), *(avg(r).alias(r) for r in rates)
    )
    return StyleClusters(teams, centres)
