"""Input normalization for the text operators, and helpers for handling words as UTF-8 byte spans."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    sizes_to_bounds,
    mix64,
    portions,
    concat_ranges,
    find_run_bounds,
    unpack_bytes,
)

# Process text in slices of this many bytes so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to prune other columns and avoid name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes become the replacement character.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def slice_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of data in ``column``."""
    for batch in filter(len, batches):
        for start, stop in portions(unpack_bytes(batch[column])[1], target_bytes):
            yield batch[start:stop]


class Spans(NamedTuple):
    """Byte spans in a batch of texts. ``bounds`` delimits the spans that belong to each text."""

    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def find_runs(byte_classes: np.ndarray, bounds: np.ndarray) -> Spans:
    """Return the maximal runs of bytes of the same class within each text, excluding class 0."""
    run_bounds = find_run_bounds(byte_classes, bounds)
    nonzero_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
    starts = run_bounds[nonzero_runs]
    return Spans(
        starts, run_bounds[nonzero_runs + 1] - starts, np.searchsorted(starts, bounds)
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, processed in 8-byte blocks."""
    starts, sizes, _ = spans
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + mix64(offsets)), sizes_to_bounds(tail_counts)[:-1]
    )
    return mix64(hashes)
