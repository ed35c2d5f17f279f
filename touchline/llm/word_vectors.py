"""Word vectors by random indexing, and document vectors pooled from them.

Every word has a fixed sparse index vector with random entries of 1 or -1. A word's vector is the sum of the
index vectors of its context words across the corpus, so words in similar contexts get similar vectors
(Sahlgren, "An introduction to random indexing", 2005). A word is a case-sensitive run of either alphanumeric
characters or symbols. Words are hashed to rows of an embedding table whose size is independent of the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    mix64,
    bounds_to_row_indices,
    pack_bytes,
    find_run_bounds,
    unpack_bytes,
)
from touchline.llm.texts import (
    select_id_and_text,
    is_word_byte,
    find_runs,
    slice_batches,
    hash_spans,
)

# Number of nonzero entries per index vector. Each is derived from 16 bits of a hash.
_INDEX_ENTRIES = 2

# Word n-gram lengths, and the dimensionality of their index vectors, which have one nonzero entry.
_PHRASE_LENGTHS = range(1, 4)
_PHRASE_DIMENSIONS = 256

# Number of row blocks used to aggregate the per-task tables.
_NUM_BLOCKS = 256

# Class of each byte: 0 for whitespace, 1 for alphanumeric or non-ASCII, and 2 for other symbols.
_BYTE_CLASSES = np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
_BYTE_CLASSES[~is_word_byte(np.arange(256))] = 0


def learn_word_vectors(
    documents: DataFrame, dimensions: int = 64, row_bits: int = 15, window: int = 1
) -> np.ndarray:
    """Learn unit-length embeddings from each full ``text``, using ``window`` context words on either side.

    Each task builds a table of partial sums, which Spark aggregates by block. Rows that no word in the
    corpus hashes to are zero.
    """
    partial_sums = select_id_and_text(documents).mapInArrow(
        partial(_sum_contexts, dimensions, row_bits, window), "block long, sums binary"
    )
    blocks = partial_sums.repartition("block").mapInArrow(
        _sum_blocks, partial_sums.schema
    )
    embeddings = np.zeros((2**row_bits, dimensions), np.float32)
    for block, sums in blocks.collect():
        embeddings.reshape(_NUM_BLOCKS, -1)[block] = np.frombuffer(sums, np.float32)
    return embeddings / np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1)


def pooled_weights(embeddings: np.ndarray) -> np.ndarray:
    """Return document vector weights, scaled so that each pooled vector counts as one scalar feature."""
    dimensions = embeddings.shape[1]
    return np.append(
        np.full(2 * dimensions, dimensions**-0.5), np.ones(3 + len(_PHRASE_LENGTHS))
    )


def pool_word_vectors(embeddings: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one document vector per text, all zeros for a text without words.

    The features are the mean and standard deviation of the word vectors, the norm of that mean, its distance
    from the mean over distinct words, the log word count, and the n-gram ``_repetition_scores``.
    """
    hashes, bounds = _hash_words(texts)
    keys = np.sort(
        bounds_to_row_indices(bounds) * len(embeddings) + _rows(hashes, len(embeddings))
    )
    run_bounds = find_run_bounds(keys)
    doc_idx, rows = np.divmod(keys[run_bounds[:-1]], len(embeddings))
    word_counts = np.diff(bounds)
    distinct_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
    weights = np.stack(
        [
            np.diff(run_bounds) / word_counts[doc_idx],
            1 / np.diff(distinct_bounds)[doc_idx],
        ]
    ).astype(np.float32)
    mean, distinct_mean, mean_square = pooled = np.zeros(
        (3, len(texts), embeddings.shape[1]), np.float32
    )
    for i, (start, stop) in enumerate(pairwise(distinct_bounds.tolist())):
        vectors = embeddings.take(rows[start:stop], axis=0)
        pooled[:2, i] = weights[:, start:stop] @ vectors
        pooled[2, i] = weights[0, start:stop] @ np.square(vectors, out=vectors)
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    norms = np.linalg.norm([mean, mean - distinct_mean], axis=2)
    return np.column_stack(
        [mean, std, *norms, np.log1p(word_counts), *_repetition_scores(hashes, bounds)]
    ).astype("f4")


def _repetition_scores(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the log ratio of the summed index vectors' squared norm to their count.

    Unrelated index vectors cancel, so the score is near 0 unless n-grams repeat. Mean pooling loses this signal.
    """
    doc_idx = bounds_to_row_indices(bounds)
    ngrams = hashes
    num_docs = len(bounds) - 1
    for length in _PHRASE_LENGTHS:
        same_doc = doc_idx[length - 1 :] == doc_idx[: len(ngrams)]
        bins = doc_idx[length - 1 :] * _PHRASE_DIMENSIONS + _rows(
            ngrams, _PHRASE_DIMENSIONS
        )
        sums = np.bincount(
            bins,
            np.sign(ngrams.view(np.int64)) * same_doc,
            num_docs * _PHRASE_DIMENSIONS,
        )
        squared_norms = np.square(sums).reshape(num_docs, -1).sum(axis=1)
        yield np.log1p(squared_norms) - np.log1p(
            np.maximum(np.diff(bounds) - length + 1, 0)
        )
        ngrams = mix64(ngrams[:-1] * GOLDEN_GAMMA + hashes[length:])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = unpack_bytes(texts)
    words = find_runs(_BYTE_CLASSES.take(data), bounds)
    return hash_spans(data, words), words.bounds


def _rows(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    return hashes.view(np.int64) & num_rows - 1


def _sum_contexts(
    dimensions: int, row_bits: int, window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in slice_batches(batches):
        sums = np.zeros(dimensions << row_bits, np.int64) if sums is None else sums
        hashes, bounds = _hash_words(batch["text"])
        doc_idx = bounds_to_row_indices(bounds)
        row_offsets = _rows(hashes, 2**row_bits) * dimensions
        hash_bits = (
            mix64(hashes)
            .view(np.uint16)
            .reshape(-1, 4)
            .T[:_INDEX_ENTRIES]
            .astype(np.int64)
        )
        for columns, signs in zip(
            (hash_bits >> 1) * dimensions >> 15, 1 - 2 * (hash_bits & 1), strict=True
        ):
            for lag in range(1, window + 1):
                same_doc = doc_idx[lag:] == doc_idx[:-lag]
                np.add.at(
                    sums, row_offsets[lag:] + columns[:-lag], signs[:-lag] * same_doc
                )
                np.add.at(
                    sums, row_offsets[:-lag] + columns[lag:], signs[lag:] * same_doc
                )
    if sums is not None:
        bounds = np.arange(_NUM_BLOCKS + 1) * (len(sums) // _NUM_BLOCKS)
        yield pa.record_batch(
            {
                "block": np.arange(_NUM_BLOCKS),
                "sums": pack_bytes(sums.astype("f4"), bounds),
            }
        )


def _sum_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"], strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                sums.as_buffer(), "f4"
            ).astype(np.int64)
    for block, sums in totals.items():
        yield pa.record_batch({"block": [block], "sums": [sums.astype("f4").tobytes()]})
