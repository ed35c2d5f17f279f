"""Apply corrections from the name audits so that each club's matches use one canonical name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from touchline.operators.audits import dedupe_matches
from touchline.operators.skew import lookup_join
from touchline.operators.spelling import team_name_variants
from touchline.operators.staging import TEAM, stage_matches, team_matches
from touchline.sources.scratch import checkpointed


def build_canonical_name_map(sides: DataFrame) -> DataFrame:
    """Map each misspelled ``team`` in a ``league`` to its canonical ``new_name``.

    Mappings are resolved transitively. Two teams that have played each other are distinct clubs however
    similar their names are, so if both would resolve to the same name, the less frequent one is not renamed.
    """
    variants = team_name_variants(sides).withColumnsRenamed(
        {"name": "team", "usual_name": "new_name"}
    )
    candidates = checkpointed(variants.select(*TEAM, "new_name", "appearances"))
    pairs = sides.filter("team != opponent").select(*TEAM, "opponent")
    matchups = checkpointed(
        lookup_join(pairs, candidates, TEAM, "left_semi").distinct()
    )
    rejected = matchups.withColumnRenamed("opponent", "new_name")
    while True:
        candidates = checkpointed(
            lookup_join(candidates, rejected, rejected.columns, "left_anti")
        )
        name_map = _resolve_name_chains(candidates)
        opponent_map = name_map.toDF(
            "league", "opponent", "other_name", "other_appearances"
        )
        mapped = lookup_join(
            lookup_join(matchups, name_map, TEAM),
            opponent_map,
            ["league", "opponent"],
            "left",
        )
        is_rarer = struct("appearances", "opponent") < struct(
            "other_appearances", "team"
        )
        conflicts = mapped.filter(col("new_name") == coalesce("other_name", "opponent"))
        rejected = checkpointed(
            conflicts.filter(col("other_name").isNull() | is_rarer)
            .select(*TEAM)
            .distinct()
        )
        if rejected.isEmpty():
            return name_map.drop("appearances")


def rename_teams(
    df: DataFrame,
    name_map: DataFrame,
    columns: Sequence[str] = ("hometeam", "awayteam"),
) -> DataFrame:
    """Replace team names in ``columns`` with their ``new_name`` from the materialized ``name_map``, if any."""
    for column in columns:
        joined = lookup_join(
            df, name_map.withColumnRenamed("team", column), ["league", column], "left"
        )
        df = joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
    return df


def clean_matches(raw: DataFrame) -> DataFrame:
    """Canonicalize team names and deduplicate to one staged row per match in a season."""
    return dedupe_matches(
        rename_teams(raw, build_canonical_name_map(team_matches(stage_matches(raw))))
    )


def _resolve_name_chains(name_map: DataFrame) -> DataFrame:
    """Resolve mappings transitively. Each points to a much more frequent name, so chains are short and acyclic."""
    while True:
        next_names = name_map.select(*TEAM, "new_name").toDF(
            "league", "new_name", "next_name"
        )
        joined = lookup_join(name_map, next_names, ["league", "new_name"], "left")
        if joined.filter(col("next_name").isNotNull()).isEmpty():
            return name_map
        updated = joined.withColumn("new_name", coalesce("next_name", "new_name"))
        name_map = checkpointed(updated.drop("next_name"))
