"""Tests for segmentation sampling against exhaustive enumeration."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    get_vocabulary_path,
)
from touchline.llm.lattice import Vocabulary
from touchline.llm.segmentation import (
    SENTENCEPIECE_MODEL_FILE,
    decode_pieces,
    sample_segmentations,
)


def enumerate_segmentations(text, alpha):
    """Return the probability of each segmentation of ``text``. Every character must be a vocabulary piece."""
    vocabulary = Vocabulary(get_vocabulary_path(SENTENCEPIECE_MODEL_FILE).read_bytes())

    def enumerate_paths(remaining):
        prefixes = [
            remaining[:size]
            for size in range(1, len(remaining) + 1)
            if remaining[:size] in vocabulary.pieces
        ]
        paths = [
            (vocabulary.pieces[prefix], *tail)
            for prefix in prefixes
            for tail in enumerate_paths(remaining[len(prefix) :])
        ]
        return paths or [()]

    all_paths = enumerate_paths(f" {text}".encode())
    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in all_paths
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_count_returns_all_segmentations_with_exact_probabilities(spark):
    exact_probs = enumerate_segmentations("the cat", 0.5)
    rows = sample_segmentations(
        create_df(spark, [(1, "the cat")]), samples=len(exact_probs) + 3
    ).collect()
    assert len(rows) == len(exact_probs) > 30
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        exact_probs
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(spark):
    num_docs = 20_000
    exact_probs = enumerate_segmentations("to be", 0.15)
    rows = collect_rows(
        sample_segmentations(
            create_df(spark, [(doc_id, "to be") for doc_id in range(num_docs)]),
            alpha=0.15,
        )
    )
    expected_probs = defaultdict(float)
    estimated_probs = defaultdict(float)
    for ordered_sample in permutations(exact_probs, 3):
        p1, p2, p3 = (exact_probs[ids] for ids in ordered_sample)
        for outcome in enumerate(ordered_sample):
            expected_probs[outcome] += p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
    observed_counts = Counter((sample, tuple(ids)) for _, sample, ids, *_ in rows)
    for outcome, prob in expected_probs.items():
        assert abs(observed_counts[outcome] - num_docs * prob) < 4.5 * math.sqrt(
            num_docs * prob
        )
    for _, _, ids, log_prob, log_inclusion, _ in rows:
        estimated_probs[tuple(ids)] += math.exp(log_prob - log_inclusion) / num_docs
    assert estimated_probs == pytest.approx(exact_probs, abs=0.008)


def test_edge_case_rows_decode_to_original_text(spark):
    samples = sample_segmentations(create_df(spark, EDGE_CASE_ROWS))
    processor = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )
    texts = dict(EDGE_CASE_ROWS)
    samples_by_doc = defaultdict(list)
    for row in decode_pieces(samples).collect():
        assert row.lossless and row.text == processor.decode(row.ids) == (
            texts[row.doc_id] or ""
        )
        assert -math.inf < row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
        samples_by_doc[row.doc_id].append(tuple(row.ids))
    for (doc_id, text), num_copies in Counter(EDGE_CASE_ROWS).items():
        num_samples = {None: 1, "": 1, "a": 2, " \t\r\n\x0b\x0c": 2}.get(text, 3)
        assert (len(samples_by_doc[doc_id]), len(set(samples_by_doc[doc_id]))) == (
            num_copies * num_samples,
            num_samples,
        )


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning(spark):
    documents = create_df(
        spark, [(doc_id, generate_text(40, doc_id % 2)) for doc_id in range(12)]
    )
    single_partition_rows = sorted(
        collect_rows(sample_segmentations(documents.coalesce(1)))
    )
    assert single_partition_rows == sorted(
        collect_rows(sample_segmentations(documents.repartition(4)))
    )
    reseeded_rows = collect_rows(sample_segmentations(documents, seed=1))
    assert (
        len({tuple(row[2]) for row in single_partition_rows + reseeded_rows})
        == 2 * 12 * 3
    )


def test_decoding_handles_nulls_and_unknown_ids(spark):
    id_lists = [None, [], [1, 272, 2], [None, -1, 10**6]]
    decoded = decode_pieces(
        create_df(spark, list(enumerate(id_lists)), "n int, ids array<int>"),
        into="score",
    )
    assert_rows(decoded.select("n", "score"), enumerate(["", "", "the", "⁇  ⁇  ⁇ "]))


def test_sampling_handles_empty_input_and_null_text(spark):
    assert collect_rows(sample_segmentations(create_df(spark, []))) == []
    assert collect_rows(sample_segmentations(create_df(spark, [(1, None)]))) == [
        (1, 0, [], 0.0, 0.0, True)
    ]
