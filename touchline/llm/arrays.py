"""NumPy helpers for the ragged arrays that tasks read from Arrow batches.

A ragged array is a flat array plus row offsets, ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to row bounds."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(bounds) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows], dtype=dtype)
    return sums


def find_run_bounds(
    values: np.ndarray, split_indices: np.ndarray | None = None
) -> np.ndarray:
    """Return the bounds of runs of equal values, also splitting at ``split_indices``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    if split_indices is not None:
        is_boundary[split_indices] = True
    return np.flatnonzero(is_boundary)


def portions(bounds: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_elements``. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(np.searchsorted(bounds, int(bounds[start]) + max_elements, "right"))
            - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row bounds of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each row of ``values``."""
    offsets = pa.py_buffer(bounds.astype(np.int64, copy=False) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def pack_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column from the rows of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer ``key`` without splitting groups; yield batches and group bounds."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        bounds = find_run_bounds(batch[key].to_numpy())[:-1]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
        buffered = [batch[bounds[-1] :]]
    for last_group in buffered:
        yield last_group, np.array([0, len(last_group)])
