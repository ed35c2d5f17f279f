"""Skew handling distributes hot keys across partitions without changing results."""

import itertools
import random

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from tests.compare import assert_rows, collect_rows
from touchline.operators import skew
from touchline.operators.ordering import with_row_numbers, with_offset_value
from touchline.session import HOT_KEY_ROWS_CONF
from touchline.sources.tables import literal_table

_rng = random.Random(0)
ROWS = [
    (_rng.choice(["hot", None, f"small {i % 40}"]), _rng.randrange(5), i)
    for i in range(3000)
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with auto-broadcast and partition coalescing disabled to mimic a large dataset."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "50")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return literal_table(session, ROWS, "key string, score int, id int")


def get_sorted_groups(sort_key):
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), sort_key(row)))
    return [
        list(group) for _, group in itertools.groupby(sorted_rows, lambda row: row[0])
    ]


def max_partition_share(df):
    partition_ids = [
        part_id
        for key, part_id in collect_rows(df.select("key", spark_partition_id()))
        if key == "hot"
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_keys_include_null_key(rows):
    _, hot_df = skew.find_hot_keys(rows, ["key"]).separate(rows)
    assert set(collect_rows(hot_df.select("key"))) == {("hot",), (None,)}


@pytest.mark.parametrize("max_hot_keys", [1, skew.MAX_HOT_KEYS])
def test_row_numbers_match_reference_sort(rows, monkeypatch, max_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    score_ranks, id_ranks = (
        {
            row: rank
            for group in get_sorted_groups(sort_key)
            for rank, row in enumerate(group, 1)
        }
        for sort_key in (lambda row: (-row[1], row[2]), lambda row: -row[2])
    )
    result_df = with_row_numbers(
        rows, ["key"], best=[desc("score"), "id"], last=[desc("id")]
    )
    assert_rows(result_df, [(*row, score_ranks[row], id_ranks[row]) for row in ROWS])


def test_hot_key_is_ranked_across_multiple_partitions(rows):
    assert (
        max_partition_share(with_row_numbers(rows, ["key"], place=["score", "id"]))
        < 0.4
    )


def test_all_keys_are_treated_as_hot_when_max_hot_keys_is_exceeded(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    non_hot_df, hot_df = skew.find_hot_keys(rows, ["key"]).separate(rows)
    assert (non_hot_df.count(), hot_df.count()) == (0, len(ROWS))


@pytest.mark.parametrize("offset", [-1, 1])
def test_lag_and_lead_cross_slice_boundaries(rows, offset):
    expected = [
        (*row, i + 1, group[i + offset][2] if 0 <= i + offset < len(group) else None)
        for group in get_sorted_groups(lambda row: row[1:])
        for i, row in enumerate(group)
    ]
    assert_rows(
        with_offset_value(rows, ["key"], ["score", "id"], "id", offset, "other"),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = literal_table(
        rows.sparkSession,
        [("hot", 1), ("hot", 2), ("small 3", 3), ("none", 4)],
        "key string, tag int",
    )
    assert_rows(
        skew.salted_join(rows, lookup_df, ["key"], how),
        collect_rows(rows.join(lookup_df, "key", how)),
    )


def test_group_totals_keep_hot_key_distributed_across_partitions(rows):
    result_df = skew.with_group_totals(rows, ["key"], count("*").alias("size"))
    assert_rows(
        result_df,
        [
            (*row, len(group))
            for group in get_sorted_groups(lambda row: row[2])
            for row in group
        ],
    )
    assert max_partition_share(result_df) < 0.4


def test_hot_key_beyond_max_hot_keys_is_still_distributed(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    null_skewed_df = rows.union(rows.filter("key IS NULL"))
    result_df = skew.with_group_totals(
        null_skewed_df, ["key"], count("*").alias("size")
    )
    assert result_df.count() == null_skewed_df.count()
    assert max_partition_share(result_df) < 0.4


def test_bloom_filter_separates_unmatched_rows_from_candidates(rows):
    keys = [("hot",), (None,), ("none",)]
    unmatched_df, candidates_df = skew.split_by_bloom_filter(
        rows, literal_table(rows.sparkSession, keys, "key string")
    )
    assert_rows(candidates_df, [row for row in ROWS if row[:1] in keys])
    assert_rows(unmatched_df, [row for row in ROWS if row[:1] not in keys])
