"""Detect misspelled team names by fuzzy matching.

Two names are within edit distance 1 if and only if they share a *wildcard pattern*: the same prefix and
suffix around zero or one character. Only the most frequent name for a pattern can be a canonical spelling,
so aggregating by pattern finds every match without comparing names pairwise.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from touchline.operators.ordering import with_row_numbers
from touchline.operators.skew import join_on, salted_join
from touchline.session import shuffle_partition_count
from touchline.sources.scratch import checkpointed

# A canonical spelling must be at least this many times as frequent as its variant.
MIN_FREQUENCY_RATIO = 3

_NORMALIZED_NAME_KEY = ["league", "folded"]


def folded(name: Column | str) -> Column:
    """Normalize a name to NFKC, lowercase it and trim spaces. Uses a UDF because Spark has no built-in NFKC."""

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFKC", text).lower().strip(" "),
            "ignore",
        )

    return normalize_names(name)


def team_name_variants(
    sides: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Find names within one edit of a much more frequent name in the same league, after normalization."""
    by_name = sides.where(col("team").isNotNull()).groupBy(
        "league", col("team").alias("name")
    )
    spellings = checkpointed(
        by_name.agg(count("*").alias("appearances")).withColumn(
            "folded", folded("name")
        )
    )

    # Structs sort field by field, so the minimum is the most frequent spelling, with ties broken by name.
    sort_key = struct((-col("appearances")).alias("rarity"), "name", "folded")
    normalized_df = spellings.groupBy(*_NORMALIZED_NAME_KEY).agg(
        F.min(sort_key).alias("same"), F.min("appearances").alias("fewest")
    )
    normalized_df = checkpointed(
        normalized_df.repartition(
            shuffle_partition_count(sides.sparkSession), *_NORMALIZED_NAME_KEY
        )
    )

    def pick_canonical(count_col: str) -> Column:
        min_count = min_ratio * col(count_col)
        return coalesce(
            *(
                when(-col(f"{candidate}.rarity") >= min_count, col(candidate))
                for candidate in ("same", "near")
            )
        )

    neighbours = _most_frequent_neighbour(
        _find_variant_candidates(normalized_df, min_ratio)
    )
    candidates = normalized_df.join(neighbours, _NORMALIZED_NAME_KEY, "left").where(
        pick_canonical("fewest").isNotNull()
    )
    return (
        salted_join(spellings, candidates, _NORMALIZED_NAME_KEY)
        .withColumn("usual", pick_canonical("appearances"))
        .where(col("usual").isNotNull())
        .select(
            "league",
            "name",
            "appearances",
            col("usual.name").alias("usual_name"),
            (-col("usual.rarity")).alias("usual_appearances"),
            (col("usual.folded") != col("folded")).cast("int").alias("distance"),
        )
    )


def _find_variant_candidates(normalized_df: DataFrame, min_ratio: int) -> DataFrame:
    """Return the normalized names that may be within one edit of a much more or much less frequent name.

    Names that share a wildcard pattern share the first or second half of its ``kept`` literal characters.
    Each half is used as a blocking key, and only blocks with both a rare and a frequent name are retained.
    """
    name = col("folded")
    kept_length = col("kept")
    is_prefix = col("is_head")
    midpoint = shiftright(kept_length, 1)
    half = when(is_prefix, left(name, midpoint)).otherwise(
        right(name, kept_length - midpoint)
    )
    kept_lengths = sequence(greatest(length(name) - 1, lit(0)), length(name))
    keyed_df = (
        normalized_df.withColumn("kept", explode(kept_lengths))
        .withColumn("is_head", explode(lit([True, False])))
        .withColumn("half", xxhash64("league", kept_length, is_prefix, half))
    )
    blocks = keyed_df.groupBy("half").agg(
        (-F.min("same.rarity") >= min_ratio * F.min("fewest")).alias("is_mixed")
    )
    candidates = salted_join(
        keyed_df, blocks.where("is_mixed"), ["half"], "left_semi", null_safe=False
    )
    return candidates.select(*_NORMALIZED_NAME_KEY, "same").distinct()


def _most_frequent_neighbour(normalized_df: DataFrame) -> DataFrame:
    """Return each name's most frequent neighbour within one edit as ``near``, if it outranks the name itself.

    Names are represented by their frequency rank in the league (``place``), and wildcard patterns by prefix
    and suffix hashes. The hashes are running XORs over the characters, so the cost is linear in name length.
    """
    ranked_df = checkpointed(
        with_row_numbers(normalized_df, ["league"], place=["same"])
    )
    chars_with_sentinel = array_append(
        regexp_extract_all("folded", lit("(?s)."), 0), ""
    )
    characters = ranked_df.select(
        "league",
        "place",
        length("folded").alias("size"),
        posexplode(chars_with_sentinel).alias("at", "character"),
    )
    name_window = Window.partitionBy("league", "place")
    running_window = name_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_hash = xxhash64("at", "character")
    reverse_hash = xxhash64(col("size") - col("at"), "character")
    prefix_hash = bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
    suffix_hash = (
        bit_xor(reverse_hash)
        .over(name_window)
        .bitwiseXOR(bit_xor(reverse_hash).over(running_window))
    )
    patterns = characters.withColumns(
        {
            "head": prefix_hash,
            "tails": array(suffix_hash, suffix_hash.bitwiseXOR(reverse_hash)),
        }
    )
    # Names sharing a pattern differ in a single character, so the alphabet size bounds each window partition.
    best_ranks = checkpointed(
        patterns.select("league", "place", "head", explode("tails").alias("tail"))
        .withColumn(
            "best", F.min("place").over(Window.partitionBy("head", "tail", "league"))
        )
        .where("best < place")
        .groupBy("league", "place")
        .agg(F.min("best").alias("best"))
    )
    name_lookup = ranked_df.select(
        "league", col("place").alias("best"), col("same").alias("near")
    )
    neighbours = salted_join(best_ranks, name_lookup, ["league", "best"])
    return join_on(neighbours, ranked_df, ["league", "place"]).select(
        *_NORMALIZED_NAME_KEY, "near"
    )
