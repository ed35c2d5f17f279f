"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Csirik and Johnson, "Bounded space on-line bin packing: best is better than first", 2001.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from touchline.llm.arrays import (
    Batches,
    sizes_to_bounds,
    bounds_to_row_indices,
    pack_bytes,
    concat_ranges,
)
from touchline.llm.texts import select_id_and_text
from touchline.llm.tokenizing import (
    BPE_VOCAB_FILE,
    Encoder,
    broadcast_vocabulary,
    append_end_token,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"

# The low bits of a sequence id hold its index within the partition; the partition id is stored above them.
_SEQUENCE_BITS = 33


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of a bitmask is set if some bin has ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = {}
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one if none fits; return the bin id and offset."""
        if self._spaces >> length:
            bin_id, free = self._take_tightest(length)
        else:
            bin_id, free = self._opened, self._capacity
            self._opened += 1
        if remaining := free - length:
            if self._open == self._limit:
                self._take_tightest(0)
            self._bins_by_space.setdefault(remaining, []).append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Remove the fullest bin with room for ``length``; return its id and free space."""
        fit_mask = self._spaces >> length
        free = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_space[free]
        if len(bins) == 1:
            self._spaces ^= 1 << free
        self._open -= 1
        return bins.pop(), free


def pack_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text``, append ``end_id`` to each document, and pack the tokens into sequences.

    Only documents longer than ``capacity`` tokens are split: the first piece holds the remainder and the
    others each fill a sequence. Returns one row per piece: ``doc_id``, a 0-based ``piece``, its ``start`` in
    the document, ``length``, ``sequence_id``, its ``offset`` in the sequence, and ``ids`` as little-endian
    ``uint32``.

    Each input partition is packed independently with ``open_bins`` bins, so there is no shuffle. Partitions
    are sorted by id to make task retries deterministic. Coalesce first if they hold only a few documents.

    A null or empty text yields only the end token. Rows with a duplicate or null id are packed like any other.
    Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, BPE_VOCAB_FILE
    )
    sorted_docs = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_docs.withColumn(
        "stream", spark_partition_id().cast("long")
    )
    return with_partition_id.mapInArrow(
        partial(_pack_batches, vocabulary, end_id, capacity, open_bins), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_batches(
    vocabulary: Broadcast, end_id: int, capacity: int, open_bins: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins)
    for batch, *encoded in Encoder.shared(vocabulary).encode(batches):
        ids, bounds = append_end_token(*encoded, end_id)
        sizes = np.diff(bounds)
        piece_counts = -(-sizes // capacity)
        row = bounds_to_row_indices(sizes_to_bounds(piece_counts))
        piece = concat_ranges(0, piece_counts)
        end = sizes[row] - (piece_counts[row] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        bin_id, offset = np.array([bins.place(size) for size in length.tolist()]).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
                "sequence_id": batch["stream"].to_numpy()[row] << _SEQUENCE_BITS
                | bin_id,
                "offset": offset,
                "ids": pack_bytes(
                    ids.astype("<u4", copy=False), sizes_to_bounds(length)
                ),
            }
        )
