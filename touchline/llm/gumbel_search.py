"""Sample segmentations without replacement using the Gumbel-top-k trick and A* search.

A *branch* is the set of segmentations that share a prefix with an emitted sample up to some node, then
diverge along an unexplored edge. Its priority is its maximum perturbed log probability, which can be sampled
from its total probability alone. This heuristic is exact, so the search descends directly from the best
branch to its best segmentation. Sibling branches along the path are pushed onto the agenda (the priority
queue) with noise truncated at that score.

Maddison, Tarlow and Minka, "A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where to
find them", 2019.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import mix64, bounds_to_row_indices, concat_ranges, row_sums
from touchline.llm.lattice import Lattice, Stretches

# A branch shares its first ``step`` edges with emitted sample ``parent``. That prefix has log probability
# ``before`` and ends at byte offset ``place``, at ``node``. ``taken`` is a bitmask of the node's excluded edges.
_BRANCH_DTYPE = np.dtype(
    [(name, "f8") for name in ("score", "before")]
    + [(name, "i8") for name in ("parent", "step", "place", "node", "taken")]
)

# Upper bound on a Gumbel variate generated from 52 random bits.
_MAX_GUMBEL_NOISE = 37.0

# Initial window size for scanning the branches along a path. It doubles on each iteration.
_INITIAL_WINDOW = 64


class SegmentationSample(NamedTuple):
    """The next segmentation for the ``texts`` that still have one: piece ``ids``, ``bounds`` and scores."""

    texts: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    log_prob: np.ndarray
    log_inclusion: np.ndarray


class GumbelSearch:
    """Vectorized search over a batch of texts. Each text's random draws depend only on its own seed."""

    def __init__(
        self, lattice: Lattice, spans: Stretches, seeds: np.ndarray, samples: int
    ):
        self._lattice = lattice
        self._stretches = spans
        self._seeds = seeds
        self._samples = samples
        bounds = spans.bounds
        # For each sample, the edge that starts at each byte offset.
        self._chosen = np.full((samples, bounds[-1]), -1, np.int32)
        self._agenda = np.zeros((len(seeds), samples + 1), _BRANCH_DTYPE)
        self._agenda["score"] = -np.inf
        root = self._agenda[:, 0]
        root["score"], root["place"] = _sample_gumbel(seeds), bounds[:-1]
        root["node"] = np.append(spans.nodes, 0)[
            np.searchsorted(spans.starts, bounds[:-1])
        ]

    def run(self) -> Iterator[SegmentationSample]:
        """Yield samples in perturbed score order. Inclusion probabilities use the best remaining score."""
        emitted = [self._emit(sample_idx) for sample_idx in range(self._samples)]
        threshold = self._agenda["score"].max(axis=1)
        for text_ids, piece_ids, bounds, log_prob in emitted:
            margin = log_prob - threshold[text_ids]
            log_inclusion = np.log(
                -np.expm1(-np.exp(margin.clip(-_MAX_GUMBEL_NOISE, _MAX_GUMBEL_NOISE)))
            )
            yield SegmentationSample(
                text_ids, piece_ids, bounds, log_prob, np.minimum(log_inclusion, margin)
            )

    def _emit(self, sample_idx: int) -> tuple[np.ndarray, ...]:
        """Pop each text's best branch from its agenda and descend to that branch's best segmentation."""
        lattice = self._lattice
        bounds = self._stretches.bounds
        text_ids = np.flatnonzero(self._agenda["score"].max(axis=1) > -np.inf)
        best_idx = self._agenda["score"][text_ids].argmax(axis=1)
        branches = self._agenda[text_ids, best_idx]
        self._agenda["score"][text_ids, best_idx] = -np.inf
        has_bytes = bounds[text_ids + 1] > bounds[text_ids]
        nonempty_ids = text_ids[has_bytes]
        branches = branches[has_bytes]

        # Each random draw is a hash of the text's seed, the sample index and the byte offset within the text.
        rng_streams = mix64(self._seeds + (sample_idx + 1)).view(np.int64) - bounds[:-1]
        prefix_lengths = branches["place"] - bounds[nonempty_ids]
        prefix = concat_ranges(bounds[nonempty_ids], prefix_lengths)
        chosen_edges = self._chosen[sample_idx]
        chosen_edges[prefix] = self._chosen[
            np.repeat(branches["parent"], prefix_lengths), prefix
        ]
        fork_edges = self._fork(
            nonempty_ids, branches, rng_streams[nonempty_ids] + branches["place"]
        )
        chosen_edges[branches["place"]] = fork_edges

        fork_offsets = bounds[1:].copy()
        fork_offsets[nonempty_ids] = branches["place"]
        span_text_ids = bounds_to_row_indices(
            np.searchsorted(self._stretches.starts, bounds)
        )
        suffix_spans = np.flatnonzero(
            self._stretches.starts > fork_offsets[span_text_ids]
        )
        self._descend(
            chosen_edges,
            np.append(self._stretches.nodes[suffix_spans], lattice.target[fork_edges]),
            np.append(
                self._stretches.starts[suffix_spans],
                branches["place"] + lattice.size[fork_edges],
            ),
            rng_streams[np.append(span_text_ids[suffix_spans], nonempty_ids)],
        )

        offsets = np.flatnonzero(chosen_edges >= 0)
        path = chosen_edges[offsets].astype(np.int64)
        path_bounds = np.searchsorted(offsets, bounds)
        self._add_siblings(
            sample_idx, nonempty_ids, branches, rng_streams, offsets, path_bounds
        )
        path_bounds = np.append(path_bounds[text_ids], len(path))
        return (
            text_ids,
            lattice.piece[path],
            path_bounds,
            row_sums(lattice.log_prob[path], path_bounds, np.float64),
        )

    def _fork(
        self, text_ids: np.ndarray, branches: np.ndarray, counters: np.ndarray
    ) -> np.ndarray:
        """Sample an outgoing edge for each branch and push its remaining edges back onto the agenda."""
        start = self._lattice.edges[branches["node"]]
        stop = self._lattice.edges[branches["node"] + 1]
        slots = np.arange((stop - start).max(initial=1))
        edges = start[:, None] + slots
        is_allowed = (edges < stop[:, None]) & (
            branches["taken"][:, None] >> slots & 1 == 0
        )
        log_probs = np.where(
            is_allowed, self._lattice.log_prob[edges * is_allowed], -np.inf
        )
        slot = (
            log_probs
            + _sample_gumbel(mix64(counters).view(np.int64)[:, None] + slots + 1)
        ).argmax(axis=1)
        log_probs[np.arange(len(slot)), slot] = -np.inf
        remaining = branches.copy()
        remaining["taken"] |= 1 << slot
        log_mass = branches["before"] + np.logaddexp.reduce(log_probs, axis=1)
        remaining["score"] = _truncate_gumbel(
            log_mass + _sample_gumbel(mix64(counters)), branches["score"]
        )
        self._push(text_ids, remaining[:, None])
        return start + slot

    def _descend(
        self,
        chosen_edges: np.ndarray,
        nodes: np.ndarray,
        offsets: np.ndarray,
        rng_streams: np.ndarray,
    ) -> None:
        """Sample a path from each node to the end of its span. Each sampled child inherits the score."""
        lattice = self._lattice
        while len(active := np.flatnonzero(nodes >= lattice.ends)):
            offsets = offsets[active]
            rng_streams = rng_streams[active]
            edges = lattice.edges.take(nodes[active])
            draws = _sample_uniform(rng_streams + offsets) - lattice.share[edges]
            pending = np.flatnonzero(draws >= 0)
            draws = draws[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                draws -= lattice.share[next_edges]
                still_pending = np.flatnonzero(draws >= 0)
                pending = pending[still_pending]
                draws = draws[still_pending]
            chosen_edges[offsets] = edges
            nodes = lattice.target[edges]
            offsets = offsets + lattice.size[edges]

    def _add_siblings(
        self,
        sample_idx: int,
        text_ids: np.ndarray,
        branches: np.ndarray,
        rng_streams: np.ndarray,
        offsets: np.ndarray,
        path_bounds: np.ndarray,
    ) -> None:
        """Push the sibling branches after each fork, until even maximum noise would not make one qualify."""
        lattice = self._lattice
        chosen_edges = self._chosen[sample_idx]
        window_size = _INITIAL_WINDOW
        step = path_bounds[text_ids] + branches["step"] + 1
        upper_bound = branches["score"]
        prefix_log_prob = (
            branches["before"] + lattice.log_prob[chosen_edges[offsets[step - 1]]]
        )
        while True:
            min_score = self._agenda["score"][text_ids].min(axis=1)
            active = np.flatnonzero(
                (prefix_log_prob + _MAX_GUMBEL_NOISE > min_score)
                & (step < path_bounds[text_ids + 1])
            )
            if not len(active):
                return
            text_ids = text_ids[active]
            step = step[active]
            upper_bound = upper_bound[active]
            prefix_log_prob = prefix_log_prob[active]
            window = step[:, None] + np.arange(window_size)
            last_step = path_bounds[text_ids + 1, None] - 1
            window_offsets = offsets[np.minimum(window, last_step)]
            edges = chosen_edges[window_offsets].astype(np.int64)
            log_probs = lattice.log_prob[edges]
            cum_log_probs = np.cumsum(
                np.column_stack([prefix_log_prob, log_probs]), axis=1
            )
            log_mass = cum_log_probs[:, :-1] + np.log(
                np.maximum(-np.expm1(log_probs), np.finfo(float).tiny)
            )
            scores = log_mass + _sample_gumbel(
                mix64(rng_streams[text_ids, None] + window_offsets)
            )
            scores[(window > last_step) | ~lattice.has_sibling[edges]] = -np.inf

            rows = np.flatnonzero(scores.max(axis=1) > min_score[active])
            top_idx = (
                rows[:, None],
                np.argsort(-scores[rows], axis=1)[:, : self._samples + 1],
            )
            siblings = np.empty(top_idx[1].shape, _BRANCH_DTYPE)
            siblings["score"] = _truncate_gumbel(
                scores[top_idx], upper_bound[rows, None]
            )
            siblings["parent"], siblings["step"] = (
                sample_idx,
                window[top_idx] - path_bounds[text_ids[rows], None],
            )
            siblings["place"], siblings["before"] = (
                window_offsets[top_idx],
                cum_log_probs[top_idx],
            )
            siblings["node"] = (
                np.searchsorted(lattice.edges, edges[top_idx], "right") - 1
            )
            siblings["taken"] = 1 << edges[top_idx] - lattice.edges[siblings["node"]]
            self._push(text_ids[rows], siblings)
            step = step + window_size
            prefix_log_prob = cum_log_probs[:, -1]
            window_size = 2 * window_size

    def _push(self, text_ids: np.ndarray, branches: np.ndarray) -> None:
        """Push a row of branches onto each text's agenda, keeping only the top ``samples + 1`` by score."""
        merged = np.concatenate([self._agenda[text_ids], branches], axis=1)
        top_idx = np.argsort(-merged["score"], axis=1, kind="stable")[
            :, : self._samples + 1
        ]
        self._agenda[text_ids] = np.take_along_axis(merged, top_idx, axis=1)


def _sample_uniform(counters: np.ndarray) -> np.ndarray:
    return ((mix64(counters) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _sample_gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_sample_uniform(counters)))


def _truncate_gumbel(perturbed: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
    """Return Gumbel variates conditioned on being below ``upper_bound``."""
    return -np.logaddexp(-perturbed, -upper_bound)
