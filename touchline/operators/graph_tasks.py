"""Executor-side helpers for the graph operators, which process Arrow batches of edges."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small graphs are bundled up to about this many edges to amortize the overhead of each array operation.
BUNDLE_ROWS = 200_000


def in_bundles(
    work: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to bundles of batches without splitting a graph partition. Input must be sorted by ``part``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        if buffer and sum(map(len, buffer)) >= BUNDLE_ROWS:
            split_index = int(
                np.searchsorted(
                    partition_ids, buffer[-1]["part"][-1].as_py(), side="right"
                )
            )
            if split_index < len(batch):
                yield from work(
                    pa.Table.from_batches([*buffer, batch[:split_index]])
                ).to_batches()
                buffer, batch = [], batch[split_index:]
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield from work(pa.Table.from_batches(buffer)).to_batches()


def index_teams(links: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the distinct (``graph``, ``team``) rows, and each edge's team and opponent as indices into them."""

    def encode_columns(*columns: str) -> np.ndarray:
        values = pa.concat_arrays(
            [chunk for column in columns for chunk in links[column].chunks]
        )
        return values.dictionary_encode().indices.to_numpy().astype(np.int64)

    name_codes = encode_columns("team", "opponent")
    vertex_keys = encode_columns("graph", "graph") * (name_codes.max() + 1) + name_codes
    _, first_edge_indices, vertex_ids = np.unique(
        vertex_keys, return_index=True, return_inverse=True
    )
    team_ids, opponent_ids = np.split(vertex_ids, 2)
    return (
        links.select(["graph", "team"]).take(first_edge_indices),
        team_ids,
        opponent_ids,
    )


def label_components(links: pa.Table) -> pa.Table:
    """Label each team with a representative member of its ``component``, using hooking and shortcutting."""
    teams, team_ids, opponent_ids = index_teams(links)
    root = np.arange(len(teams))
    while (root[team_ids] != root[opponent_ids]).any():
        np.minimum.at(root, root[team_ids], root[opponent_ids])
        while (root[root] != root).any():
            root = root[root]
    return teams.append_column("component", teams["team"].take(root))
