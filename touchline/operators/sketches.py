"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from touchline.operators.marts import MIN_MATCHES_FOR_AVERAGE

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def season_sketches(archive: DataFrame) -> DataFrame:
    """Return one row per season with ``n_rows`` and mergeable HLL sketches of ``teams`` and ``pairings``."""

    def build_sketch(*columns: str) -> Column:
        # Hash first to distinguish (a, b) from (b, a) and to count empty strings, which a sketch would skip.
        key_hash = when(concat(*columns).isNotNull(), xxhash64(*columns))
        return hll_sketch_agg(key_hash, SKETCH_PRECISION)

    return archive.groupBy("season").agg(
        count("*").alias("n_rows"),
        hll_union(build_sketch("hometeam"), build_sketch("awayteam")).alias("teams"),
        build_sketch("hometeam", "awayteam").alias("pairings"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per season, plus an overall rollup row with a null season."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("teams", "pairings")
    )
    return sketches.rollup("season").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def points_per_match_quartiles(sides: DataFrame) -> DataFrame:
    """Estimate quartiles of team points per match by season, plus an overall rollup row with a null season."""
    team_seasons = sides.groupBy("season", "league", "team").agg(
        count("*").alias("n"), avg("points").alias("ppm")
    )
    quartiles = percentile_approx("ppm", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        team_seasons.filter(col("n") >= MIN_MATCHES_FOR_AVERAGE)
        .rollup("season")
        .agg(
            count("*").alias("team_seasons"),
            *(quartiles[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))),
        )
    )
