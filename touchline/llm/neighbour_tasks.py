"""Numeric kernels for the nearest-neighbour graph, operating on Arrow batches of int8-quantized vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from touchline.llm.arrays import (
    Batches,
    sizes_to_bounds,
    bounds_to_row_indices,
    pack_bytes,
    portions,
    concat_ranges,
    unpack_bytes,
    rebatch_by_key,
)

# Number of vector components processed at a time.
_CHUNK_SIZE = 2**18


def encode(dimensions: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Quantize each ``node``'s ``vector`` to an int8 ``code``, padded or truncated to ``dimensions``."""
    for batch in filter(len, batches):
        sizes = batch["vector"].value_lengths().to_numpy()
        vectors = np.zeros((len(batch), max(dimensions, sizes.max())))
        vectors[
            bounds_to_row_indices(sizes_to_bounds(sizes)), concat_ranges(0, sizes)
        ] = (batch["vector"].flatten().to_numpy())
        codes = np.rint(
            127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        packed = pack_bytes(
            codes[:, :dimensions].ravel(), np.arange(len(batch) + 1) * dimensions
        )
        yield pa.record_batch({"node": batch["node"], "code": packed})


def decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded vectors and their L2 norms. Integer values keep dot products exact in any order."""
    vectors = (
        unpack_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float32)
    )
    return vectors, np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))


def introduce(offers: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run the NN-Descent local join: find each ``node``'s top candidates among each ``pivot``'s neighbours.

    Pairs in which neither node is ``fresh`` for the pivot were already compared and are skipped. Candidates
    must score above the node's ``floor``.
    """
    for batch, group_bounds in rebatch_by_key(batches, "pivot"):
        vectors, norms = decode(batch["code"])
        nodes = batch["node"].to_numpy()
        thresholds = batch["floor"].to_numpy()
        fresh = batch["fresh"].to_numpy(zero_copy_only=False)
        for start, stop in portions(
            group_bounds,
            _CHUNK_SIZE // max(vectors.shape[1], np.diff(group_bounds).max()),
        ):
            sizes = np.diff(group_bounds[start : stop + 1])
            slots = np.arange(sizes.max())
            is_valid = slots < sizes[:, None]
            rows = (group_bounds[start:stop, None] + slots) * is_valid
            group_vectors = vectors[rows]
            group_norms = norms[rows]
            is_new = fresh[rows]
            scores = (
                group_vectors
                @ group_vectors.transpose(0, 2, 1)
                / (group_norms[:, :, None] * group_norms[:, None, :])
            )
            is_candidate = (
                scores > np.where(is_valid, thresholds[rows], np.inf)[:, :, None]
            )
            is_candidate &= (
                (is_new[:, :, None] | is_new[:, None, :])
                & is_valid[:, None, :]
                & (slots[:, None] != slots)
            )
            group_idx, slot_idx = np.nonzero(is_candidate.any(axis=2))
            scores = np.where(
                is_candidate[group_idx, slot_idx], scores[group_idx, slot_idx], -np.inf
            )
            top_k = np.argpartition(-scores, min(offers, len(slots)) - 1, axis=1)[
                :, :offers
            ]
            scores = np.take_along_axis(scores, top_k, axis=1)
            node_idx, candidate_idx = np.nonzero(scores > -np.inf)
            yield pa.record_batch(
                {
                    "node": nodes[rows[group_idx, slot_idx][node_idx]],
                    "neighbour": nodes[
                        rows[group_idx[node_idx], top_k[node_idx, candidate_idx]]
                    ],
                    "score": scores[node_idx, candidate_idx],
                }
            )


def enter(entries: Broadcast, count: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` entry nodes nearest to each ``query``'s ``code`` by cosine similarity."""
    nodes, vectors, norms = entries.value
    for batch in batches:
        for start, stop in portions(
            np.arange(len(batch) + 1), _CHUNK_SIZE // len(nodes)
        ):
            queries, query_norms = decode(batch["code"][start:stop])
            scores = queries @ vectors.T / np.outer(query_norms, norms)
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            yield pa.record_batch(
                {
                    "query": np.repeat(
                        batch["query"][start:stop].to_numpy(), top_k.shape[1]
                    ),
                    "node": nodes[top_k].ravel(),
                    "score": np.take_along_axis(scores, top_k, axis=1).ravel(),
                }
            )


def expand(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Score a node's ``neighbours`` against each ``query``'s ``code`` and yield those above its ``floor``."""
    for batch in filter(len, batches):
        queries, query_norms = decode(batch["code"])
        bounds = sizes_to_bounds(batch["neighbours"].value_lengths().to_numpy())
        for start, stop in portions(bounds, _CHUNK_SIZE // queries.shape[1]):
            neighbours = batch["neighbours"][start:stop].flatten()
            vectors, norms = decode(neighbours.field("code"))
            query_idx = start + bounds_to_row_indices(bounds[start : stop + 1])
            scores = np.einsum("ij,ij->i", vectors, queries[query_idx]) / (
                norms * query_norms[query_idx]
            )
            candidate_idx = np.flatnonzero(
                scores > batch["floor"].to_numpy()[query_idx]
            )
            yield pa.record_batch(
                {
                    "query": batch["query"].take(query_idx[candidate_idx]),
                    "node": neighbours.field("node").take(candidate_idx),
                    "score": scores[candidate_idx],
                }
            )
