"""Exact nearest-neighbour search over distinct low-dimensional points.

A k-d tree built from a sample partitions the points into roughly balanced cells. A search in each point's own
cell gives an upper bound on the distance to its true neighbours. Only cells within that bound are then queried.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.models.neighbour_tasks import Cells, to_rotated_matrix, find_k_nearest
from touchline.session import hot_key_rows, shuffle_partition_count

SAMPLE_PER_CELL = 32

# Caps the sample used to build the tree at about half a million points. It does not affect the result.
MAX_CELLS = 16_384


def find_nearest_neighbours(points: DataFrame, k: int, payload: str) -> DataFrame:
    """Return the ``distance`` and ``payload`` of the ``k`` nearest neighbours of each ``point``.

    The input must be materialised and deduplicated. Each point is its own nearest neighbour. The result may
    include a few rows beyond the ``k`` nearest, which the caller should filter out.
    """
    spark = points.sparkSession
    schema = (
        f"point array<double>, distance double, {points.select(payload).schema.toDDL()}"
    )
    num_points = points.count()
    if num_points == 0:
        return points.select("point", lit(0.0).alias("distance"), payload)
    target_cells = min(
        max(shuffle_partition_count(spark), 2 * num_points // hot_key_rows(spark)),
        MAX_CELLS,
    )
    sample_fraction = min(1.0, 1.25 * SAMPLE_PER_CELL * target_cells / num_points)
    sample = points.select("point").sample(sample_fraction, seed=0).toArrow()
    tree = Cells.dividing(to_rotated_matrix(sample), SAMPLE_PER_CELL)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, cell_idx = tree.within(to_rotated_matrix(batch), np.zeros(len(batch)))
            yield batch.append_column("cell", pa.array(cell_idx))

    def build_queries(cell_points: pa.Table) -> pa.Table:
        coords = to_rotated_matrix(cell_points)
        # Add an epsilon so that rounding cannot exclude a neighbour exactly on the boundary.
        radii = (
            find_k_nearest(coords, coords, np.zeros(len(coords)), k)[0].max(axis=1)
            + 1e-9
        )
        point_idx, cell_idx = tree.within(coords, radii)
        return pa.table(
            {
                "point": cell_points["point"].take(point_idx),
                "radius": radii[point_idx],
                "cell": cell_idx,
            }
        )

    def search_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        distances = np.empty((0, k))
        indices = np.empty((0, k), int)
        radii = np.empty(0)
        if len(queries) and len(cell_points):
            radii = queries["radius"].to_numpy()
            distances, indices = find_k_nearest(
                to_rotated_matrix(queries), to_rotated_matrix(cell_points), radii, k
            )
        in_radius = distances < radii[:, None]
        query_points = queries["point"].take(in_radius.nonzero()[0])
        neighbours = cell_points[payload].take(indices[in_radius])
        return pa.table(
            {
                "point": query_points,
                "distance": distances[in_radius],
                payload: neighbours,
            }
        )

    def group_points_by_cell() -> DataFrame:
        with_cell = points.mapInArrow(
            assign_cells, f"{points.schema.toDDL()}, cell bigint"
        )
        return with_cell.repartition(target_cells, "cell").groupBy("cell")

    queries = group_points_by_cell().applyInArrow(
        build_queries, "point array<double>, radius double, cell bigint"
    )
    return (
        queries.repartition(target_cells, "cell")
        .groupBy("cell")
        .cogroup(group_points_by_cell())
        .applyInArrow(search_cell, schema)
    )
