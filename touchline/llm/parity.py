"""Executor-side computation of shingle sets and their parity sketches.

In a parity sketch, each set member flips the bit selected by its hash. Shared members cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference, regardless of
sketch width. Two widths are used:

- The full sketch has one bit per 64-bit hash and is split into blocks. A block's *signature* is a hash of
  the XOR of its set bit positions. Sets that differ in ``d`` members differ in at most ``d`` signatures.
- The folded sketch has a few bits per member and prunes candidate pairs before the exact set comparison.

Sketches are only comparable if they use the same blocks, so set sizes are bucketed into bands. A pair is
compared in the band of its smaller set, and each set is sketched for every band that could contain a match
of smaller or equal size.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    bounds_to_row_indices,
    pack_lists,
    concat_ranges,
    row_sums,
    find_run_bounds,
    unpack_bytes,
)
from touchline.llm.texts import is_word_byte, find_runs, hash_spans

# The largest set size in each band. A growth factor of 1.5 minimizes the total number of signatures.
_BAND_UPPER_BOUNDS = np.array(
    list(accumulate(range(55), lambda upper, _: upper * 3 // 2 + 1, initial=1))
)

# Blocks added to the size-proportional count, to smooth out random variation for small sets.
_EXTRA_BLOCKS = 8

_FOLDED_BITS_PER_MEMBER = 8


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their row bounds.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle of all its words.
    """
    data, bounds = unpack_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    spans = find_runs(is_word_byte(data), bounds)
    word_counts = np.diff(spans.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(
        hash_spans(data, spans), np.repeat(spans.bounds[1:], padding), 0
    )
    rolling_hashes = word_hashes
    for offset in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
    sizes = np.maximum(word_counts + padding - (width - 1), 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(sizes_to_bounds(word_counts + padding)[:-1], sizes)
        ]
    )
    bounds = sizes_to_bounds(sizes)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    run_bounds = find_run_bounds(shingles, bounds)
    return shingles[run_bounds[:-1]], np.searchsorted(run_bounds, bounds)


def block_signatures(
    members: np.ndarray, bounds: np.ndarray, threshold_pct: int, block_factor: float
) -> tuple[np.ndarray, dict]:
    """Build one sketch per non-empty set and band; return the set indices and the sketch columns.

    ``needed`` is one more than the maximum symmetric difference with a matching set, so any ``needed``
    signatures include one shared with that set. Sketches have ``block_factor`` times as many blocks as that
    requires. Empty blocks are identical across sets and are omitted unless there are too few non-empty ones.
    ``spare`` is the number of signatures in excess of ``needed``.
    """
    sizes = np.diff(bounds)
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * threshold_pct // 100))
    band_counts = np.where(
        sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1, 0
    )
    set_index = bounds_to_row_indices(sizes_to_bounds(band_counts))
    band = concat_ranges(min_band, band_counts)
    size = sizes[set_index]
    band_max = _BAND_UPPER_BOUNDS[band]
    max_distance_pct = 100 - threshold_pct
    required = 1 + np.where(
        size <= band_max,
        size * max_distance_pct // threshold_pct,
        (size + band_max) * max_distance_pct // (100 + threshold_pct),
    )
    block_counts = (
        np.ceil(
            block_factor * (band_max * max_distance_pct // threshold_pct + 1)
        ).astype(np.int64)
        + _EXTRA_BLOCKS
    )

    hashes = members[concat_ranges(bounds[set_index], size)]
    sketch_bounds = sizes_to_bounds(size)
    block = (hashes >> 32) * np.repeat(block_counts.astype(np.uint64), size) >> 32
    block_bounds = find_run_bounds(block, sketch_bounds)
    parities, block = np.bitwise_xor.reduceat(hashes, block_bounds[:-1]), block[
        block_bounds[:-1]
    ].view(np.int64)
    parity_bounds = np.searchsorted(block_bounds, sketch_bounds)
    padding = np.maximum(required - np.diff(parity_bounds), 0)
    if padding.any():
        empty_blocks = [
            np.setdiff1d(
                np.arange(required[i]), block[parity_bounds[i] : parity_bounds[i + 1]]
            )[: padding[i]]
            for i in np.flatnonzero(padding)
        ]
        positions = np.repeat(parity_bounds[1:], padding)
        parities, block = np.insert(parities, positions, 0), np.insert(
            block, positions, np.concatenate(empty_blocks)
        )
    counts = np.diff(parity_bounds) + padding
    signatures = mix64(parities + mix64(np.repeat(band, counts) << 40 | block)).view(
        np.int64
    )
    columns = {"band": band, "needed": required, "spare": counts - required}
    return set_index, columns | {
        "signatures": pack_lists(signatures, sizes_to_bounds(counts))
    }


def folded_sketches(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each set's folded parity sketch as a row of 64-bit words."""
    num_words = -(-_FOLDED_BITS_PER_MEMBER * len(members) // (64 * (len(bounds) - 1)))
    sketches = np.zeros((len(bounds) - 1) * num_words, np.uint64)
    word_index = ((members >> 32) * np.uint64(num_words) >> 32).view(np.int64)
    np.bitwise_xor.at(
        sketches,
        bounds_to_row_indices(bounds) * num_words + word_index,
        np.uint64(1) << (members & np.uint64(63)),
    )
    return sketches.reshape(-1, num_words)


def find_spanning_links(
    members: np.ndarray, bounds: np.ndarray, components: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield enough verified pairs to produce the same connected components as all similar pairs would.

    ``components`` holds each set's known component label; sets in the same component are not compared.
    """
    components = components.copy()
    tile = Tile(members, bounds, threshold_pct)
    for set_index in range(len(components) - 1):
        candidates = (
            set_index
            + 1
            + np.flatnonzero(components[set_index + 1 :] != components[set_index])
        )
        if len(candidates) and len(matches := tile.partners(set_index, candidates)):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[set_index]
            yield from (
                (set_index, match_index)
                for match_index in matches[first_indices].tolist()
            )


class Tile:
    """A group of sets compared pairwise within one task."""

    def __init__(self, members: np.ndarray, bounds: np.ndarray, threshold_pct: int):
        self._members = members
        self._bounds = bounds
        self._percent = threshold_pct
        self._sizes = np.diff(bounds)
        self._sketches = folded_sketches(members, bounds)

    def partners(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` similar to a set: prune by sketch, then verify the Jaccard similarity."""
        size_sums = self._sizes[candidates] + self._sizes[set_index]
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[set_index]
        ).sum(axis=1, dtype=np.int64)
        is_close = distances * (100 + self._percent) <= size_sums * (
            100 - self._percent
        )
        overlaps = count_overlaps(
            self._members, self._bounds, set_index, candidates[is_close]
        )
        return candidates[is_close][
            100 * overlaps >= self._percent * (size_sums[is_close] - overlaps)
        ]


def count_overlaps(
    members: np.ndarray, bounds: np.ndarray, set_index: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the set at ``set_index`` with each candidate. Sets must be sorted."""
    set_members = members[bounds[set_index] : bounds[set_index + 1]]
    sizes = bounds[candidates + 1] - bounds[candidates]
    if not len(set_members) or not len(candidates):
        return np.zeros(len(candidates), np.int64)
    candidate_members = members[concat_ranges(bounds[candidates], sizes)]
    return row_sums(
        set_members.take(set_members.searchsorted(candidate_members), mode="clip")
        == candidate_members,
        sizes_to_bounds(sizes),
    )
