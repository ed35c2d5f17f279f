"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_table_rows,
    split_words,
)
from touchline.llm import queries
from touchline.llm.arrays import sizes_to_bounds, mix64
from touchline.llm.jaccard import near_duplicate_groups
from touchline.llm.parity import block_signatures, folded_sketches


def brute_force_duplicate_groups(
    rows, shingle_size=5, threshold_pct=80, count_links=False
):
    word_lists = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in word_lists
    ]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    link_counts = Counter()
    for current, shingles in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            candidate for shingle in shingles for candidate in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[candidate]) - overlap
            ):
                link_counts.update([current, candidate])
                for member in (merged := groups[current] | groups[candidate]):
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(current)
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_sets[i]), group_ids[i], link_counts[i])[: 3 + count_links]
        for i, row in enumerate(rows)
    ]


def generate_near_duplicates(seed):
    """Generate texts by successive random edits, so many pairs fall just above or below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for num_words in (6, 9, 14, 30, 45, 70, 110, 400):
        variants = [split_words(generate_text(num_words, seed + num_words))]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + num_words // 30)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = [
                    f"new{rng.randrange(3)}"
                ] * rng.randint(0, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 500),
    st.floats(0, 1),
    st.sampled_from([10, 50, 80, 100]),
    st.sampled_from([0, 8]),
)
def test_sets_at_threshold_share_a_required_signature(
    overlap, left_fraction, threshold_pct, hash_shift
):
    num_different = overlap * (100 - threshold_pct) // threshold_pct
    num_left_only = round(left_fraction * num_different)
    hashes = mix64(np.arange(overlap + num_different) + 1000 * overlap) >> hash_shift
    hash_sets = [
        np.sort(hashes[: num_left_only + overlap]),
        np.sort(hashes[num_left_only:]),
    ]
    flat_hashes = np.concatenate(hash_sets)
    bounds = sizes_to_bounds([len(hash_set) for hash_set in hash_sets])
    assert (
        np.bitwise_count(np.bitwise_xor(*folded_sketches(flat_hashes, bounds))).sum()
        <= num_different
    )

    set_indices, columns = block_signatures(flat_hashes, bounds, threshold_pct, 1.2)
    band = min(columns["band"][set_indices == i].max() for i in (0, 1))
    sketch_indices = np.flatnonzero(columns["band"] == band)
    left, right = (
        set(columns["signatures"][index].as_py()) for index in sketch_indices
    )
    assert left & right
    for index, unshared in zip(
        sketch_indices, (left - right, right - left), strict=True
    ):
        assert len(unshared) < columns["needed"][index]


def test_sample_data_groups_match_brute_force(spark, sample_data):
    expected = brute_force_duplicate_groups(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    )
    assert_rows(queries.duplicate_groups(spark, sample_data), expected)


def test_grouping_handles_edge_cases_and_exact_threshold(spark):
    words = split_words(generate_text(105, 7))
    rows = EDGE_CASE_ROWS + [(100, " ".join(words[:84])), (101, " ".join(words[:104]))]
    rows += [(102, " ".join(words[::-1][:84])), (103, " ".join(words[::-1]))]
    rows += [
        (104, generate_text(300, 1)),
        (104, generate_text(300, 2)),
        (105, generate_text(301, 2)),
        (None, generate_text(301, 1)),
    ]
    expected = brute_force_duplicate_groups(rows)
    assert {(101, 100, 100), (103, 101, 103), (105, 297, 104), (None, 297, 104)} < set(
        expected
    )
    assert_rows(near_duplicate_groups(create_df(spark, rows)), expected)


@pytest.mark.parametrize("width, percent, chunk", [(5, 80, 3000), (2, 60, 2**19)])
def test_finds_all_similar_pairs_across_tiles(spark, width, percent, chunk):
    rows = generate_near_duplicates(width)
    groups = near_duplicate_groups(
        create_df(spark, rows), width, percent, chunk, count_links=True
    )
    assert_rows(
        groups, brute_force_duplicate_groups(rows, width, percent, count_links=True)
    )


def test_hot_key_splitting_handles_large_groups_and_shared_passages(spark):
    session = spark.newSession()
    session.conf.set("spark.touchline.hotKeyRows", "60")
    session.conf.set("spark.touchline.broadcastBytes", "0")
    texts = [generate_text(60, 1)] * 100 + [
        f"{generate_text(80, 2)} tail{i}" for i in range(100)
    ]
    texts += [
        f"{generate_text(100, 3)} {generate_text(8 + i % 12, 100 + i)}"
        for i in range(100)
    ]
    rows = list(enumerate(texts))
    assert_rows(
        near_duplicate_groups(create_df(session, rows), chunk_shingles=20_000),
        brute_force_duplicate_groups(rows),
    )


def test_empty_input_produces_no_groups(spark):
    assert collect_rows(near_duplicate_groups(create_df(spark, []))) == []
