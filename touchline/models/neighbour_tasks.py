"""Balanced k-d tree partitioning, and nearest-neighbour search within a single task."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Within a task, distances are only computed against blocks of about this many points.
BLOCK_POINTS = 64


@dataclass(frozen=True)
class Cells:
    """A k-d tree split at the median of the highest-variance axis. Each level lists its splits in cell order."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def dividing(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Build a tree whose leaf cells each hold between ``leaf_size`` and ``2 * leaf_size`` points."""
        levels, cells = [], [points]
        while len(points) >= 2 * leaf_size * len(cells):
            axes = [int(cell.std(axis=0).argmax()) for cell in cells]
            sorted_cells = (
                cell[cell[:, axis].argsort()]
                for cell, axis in zip(cells, axes, strict=True)
            )
            cells = [half for cell in sorted_cells for half in np.array_split(cell, 2)]
            thresholds = [
                upper[0, axis] for upper, axis in zip(cells[1::2], axes, strict=True)
            ]
            levels.append((np.array(axes), np.array(thresholds)))
        return cls(levels)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and cell indices for all cells within each point's radius, sorted by point."""
        point_idx = np.arange(len(points))
        cell_idx = np.zeros(len(points), int)
        offsets = np.zeros(points.shape)
        for axes, thresholds in self.levels:
            split_offset = points[point_idx, axes[cell_idx]] - thresholds[cell_idx]
            near_child = 2 * cell_idx + (split_offset >= 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), axes[cell_idx]] = split_offset
            in_radius = (far_offsets**2).sum(axis=1) < radii[point_idx] ** 2
            point_idx = np.append(point_idx, point_idx[in_radius])
            cell_idx = np.append(near_child, near_child[in_radius] ^ 1)
            offsets = np.vstack([offsets, far_offsets[in_radius]])
        order = point_idx.argsort(kind="stable")
        return point_idx[order], cell_idx[order]


def to_rotated_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``point`` column to a matrix and apply a fixed rotation.

    Rate features have low cardinality. The rotation preserves distances while breaking ties on every axis.
    """
    flat = pa.chunked_array(points["point"]).combine_chunks().flatten().to_numpy()
    matrix = flat.reshape(len(points), -1)
    return (
        matrix
        @ np.linalg.qr(np.random.RandomState(0).normal(size=(matrix.shape[1],) * 2))[0]
    )


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points in the blocks within its radius.

    Results with fewer than ``k`` neighbours are padded with infinite distances.
    """
    tree = Cells.dividing(points, BLOCK_POINTS)
    points_by_block = _group_by_cell(*tree.within(points, np.zeros(len(points))))
    distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), int)
    for block, query_idx in _group_by_cell(*tree.within(queries, radii)).items():
        point_idx = points_by_block.get(block, np.empty(0, int))
        squared_distances = sum(
            (queries[query_idx, axis, None] - points[point_idx, axis]) ** 2
            for axis in range(points.shape[1])
        )
        candidate_distances = np.hstack(
            [distances[query_idx], np.sqrt(squared_distances)]
        )
        candidate_indices = np.hstack(
            [indices[query_idx], np.broadcast_to(point_idx, squared_distances.shape)]
        )
        top_k = np.argpartition(candidate_distances, k - 1, axis=1)[:, :k]
        distances[query_idx], indices[query_idx] = (
            np.take_along_axis(values, top_k, 1)
            for values in (candidate_distances, candidate_indices)
        )
    return distances, indices


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells, np.split(indices[order], starts[1:]), strict=False))
