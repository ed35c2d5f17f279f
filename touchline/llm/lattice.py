"""Lattice of all segmentations of texts under a SentencePiece vocabulary, with their probabilities."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import (
    sizes_to_bounds,
    bounds_to_row_indices,
    pack_bytes,
    unpack_bytes,
)

# SentencePiece represents a space with this character.
MARKER = "▁"

# A node has one edge per piece length, and the search stores a set of edges as a single integer bitmask.
MAX_PIECE_CHARS = 63


class Vocabulary:
    """A model's pieces as byte strings, with a log probability for each.

    Unigram models provide their own log probabilities. BPE models have only ranks, which are converted to
    probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a").startswith(MARKER)
        self.pieces: dict[bytes, int] = {}
        # If a leading byte has no byte-fallback piece, its whole character maps to the unknown piece.
        self.fallback_ids = np.full(256, processor.unk_id(), np.int32)
        self.fallback_sizes = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], np.arange(256), "right"
        )
        surfaces = []
        piece_ids = list(range(len(processor)))
        for piece_id, piece in enumerate(processor.id_to_piece(piece_ids)):
            if processor.is_byte(piece_id):
                byte = int(piece[1:-1], 16)
                self.fallback_ids[byte], self.fallback_sizes[byte] = piece_id, 1
                surfaces.append(bytes([byte]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(MARKER, " ").encode())
                if len(piece) <= MAX_PIECE_CHARS and not processor.is_unused(piece_id):
                    self.pieces[surfaces[-1]] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self.log_probs = np.array(processor.get_score(piece_ids))
        if (self.log_probs == self.log_probs.round()).all():
            ranks = np.full(len(piece_ids), len(self.pieces) + 1)
            ranks[list(self.pieces.values())] = 1 + np.arange(len(self.pieces))
            self.log_probs = -np.log(ranks * (1 / ranks).sum())

    def normalize(self, text: str) -> str:
        """Apply the model's normalization, preserving literal markers if the text is otherwise unchanged."""
        normalized = self._processor.normalize(text).replace(MARKER, " ")
        original = " " * self._adds_space + text
        return (
            original
            if MARKER in text and original.replace(MARKER, " ") == normalized
            else normalized
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. All ids must be valid."""
        data, piece_bounds = unpack_bytes(self._surfaces.take(ids.flatten()))
        texts = pack_bytes(
            data, piece_bounds[sizes_to_bounds(ids.value_lengths().to_numpy())]
        ).to_pylist()
        return [
            text.removeprefix(b" " * self._adds_space).decode(errors="replace")
            for text in texts
        ]


class Trie:
    """Byte-level transition table for a vocabulary's pieces. State 0 is both the root and the dead state."""

    def __init__(self, vocabulary: Vocabulary):
        states = {b"": 0}
        for piece in vocabulary.pieces:
            for size in range(1, len(piece) + 1):
                states.setdefault(piece[:size], len(states))
        prefixes = list(states)[1:]
        self.pieces = np.array(
            [vocabulary.pieces.get(prefix, -1) for prefix in states], np.int32
        )
        self.steps = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.steps[[256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]] = (
            range(1, len(states))
        )
        # True for byte pairs that never occur inside a piece or a UTF-8 character.
        self.separates = np.arange(256**2) & 0xC0 != 0x80
        self.separates[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False


class Stretches(NamedTuple):
    """Text spans whose boundaries no piece crosses, with each span's starting byte offset and lattice node.

    ``bounds`` holds the byte offsets of the texts.
    """

    starts: np.ndarray
    nodes: np.ndarray
    bounds: np.ndarray

    def of_texts(self, start: int, stop: int) -> "Stretches":
        """Return the spans of the texts in the range ``[start, stop)``."""
        bounds = self.bounds[start : stop + 1]
        span_slice = slice(*np.searchsorted(self.starts, bounds[[0, -1]]))
        return Stretches(
            self.starts[span_slice] - bounds[0],
            self.nodes[span_slice],
            bounds - bounds[0],
        )


class Lattice:
    """Segmentations of texts, each weighted by the product of its piece probabilities raised to ``alpha``.

    The distribution factorizes over spans, mostly words, so identical spans share their nodes. A node is a
    span with a number of bytes remaining; nodes below ``ends`` are terminal. Node ``i`` has the edges
    ``edges[i]`` to ``edges[i + 1]``, longest first. An edge has a ``piece``, its ``size`` in bytes, a
    ``target`` node, and the conditional ``log_prob`` of taking the edge from its source node.
    """

    def __init__(
        self, vocabulary: Vocabulary, trie: Trie, texts: pa.Array, alpha: float
    ):
        data, bounds = unpack_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = trie.separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[bounds] = True
        span_bounds = np.flatnonzero(is_boundary)
        encoded = pack_bytes(data, span_bounds).dictionary_encode()
        distinct_data, distinct_bounds = unpack_bytes(encoded.dictionary)

        # Number nodes by bytes remaining and then by span, longest first, so each level is contiguous.
        sizes = np.diff(distinct_bounds)
        order = np.argsort(-sizes)
        levels = sizes_to_bounds(np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1])
        remaining = bounds_to_row_indices(levels)
        span_ids = np.arange(len(remaining)) - levels[remaining]
        first_nodes = np.empty(len(sizes), np.int64)
        first_nodes[order] = levels[sizes[order]] + np.arange(len(sizes))
        self.stretches = Stretches(
            span_bounds[:-1], first_nodes[encoded.indices.to_numpy()], bounds
        )
        self.ends = len(sizes)

        matches = self._match(
            vocabulary,
            trie,
            distinct_data,
            distinct_bounds[1:][order][span_ids] - remaining,
            remaining,
        )
        degrees = np.zeros(len(remaining), np.int8)
        for nodes, _, _ in matches:
            degrees[nodes] += 1
        self.edges = sizes_to_bounds(degrees)
        self.has_sibling = np.repeat(degrees > 1, degrees)
        self.piece, self.target = np.empty((2, self.edges[-1]), np.int32)
        self.size = np.empty(self.edges[-1], np.uint8)
        for nodes, size, pieces in matches:
            degrees[nodes] -= 1
            edge_ids = self.edges[nodes] + degrees[nodes]
            self.piece[edge_ids], self.size[edge_ids] = pieces, size
            self.target[edge_ids] = levels[remaining[nodes] - size] + span_ids[nodes]
        self.log_prob = self._condition(
            (alpha * vocabulary.log_probs)[self.piece], levels
        )
        # Sampling scans a node's edges in order; the last takes the remaining mass to absorb rounding error.
        self.share = np.exp(self.log_prob, dtype=np.float32)
        self.share[self.edges[self.ends + 1 :] - 1] = np.inf

    def _match(
        self,
        vocabulary: Vocabulary,
        trie: Trie,
        data: np.ndarray,
        offsets: np.ndarray,
        remaining: np.ndarray,
    ) -> list[tuple]:
        """Return the start nodes, sizes and ids of matching pieces, shortest pieces first."""
        matches, unmatched = [], remaining > 0
        nodes = np.flatnonzero(unmatched)
        states = np.zeros(len(nodes), np.int64)
        while len(nodes):
            size = len(matches) + 1
            states = trie.steps[states << 8 | data[offsets[nodes] + (size - 1)]].astype(
                np.int64
            )
            pieces = trie.pieces[states]
            hits = np.flatnonzero(pieces >= 0)
            matches.append((nodes[hits], size, pieces[hits]))
            unmatched[matches[-1][0]] = False
            active = np.flatnonzero((states > 0) & (remaining[nodes] > size))
            nodes, states = nodes[active], states[active]
        nodes = np.flatnonzero(unmatched)
        first_bytes = data[offsets[nodes]]
        return [
            *matches,
            (
                nodes,
                vocabulary.fallback_sizes[first_bytes],
                vocabulary.fallback_ids[first_bytes],
            ),
        ]

    def _condition(self, weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Normalize edge log weights to log probabilities with the backward algorithm, level by level."""
        log_beta = np.zeros(levels[-1])
        for start, stop in zip(levels[1:-1].tolist(), levels[2:].tolist(), strict=True):
            edge_bounds = self.edges[start : stop + 1]
            edge_slice = slice(edge_bounds[0], edge_bounds[-1])
            totals = weights[edge_slice] + log_beta[self.target[edge_slice]]
            log_beta[start:stop] = np.logaddexp.reduceat(
                totals, edge_bounds[:-1] - edge_bounds[0]
            )
            weights[edge_slice] = totals - np.repeat(
                log_beta[start:stop], np.diff(edge_bounds)
            )
        return weights
