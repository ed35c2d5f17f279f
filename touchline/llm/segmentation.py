"""SentencePiece encoding and decoding, with sampling of distinct segmentations for subword regularisation."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import Batches, pack_lists, portions
from touchline.llm.gumbel_search import GumbelSearch
from touchline.llm.lattice import Lattice, Trie, Vocabulary
from touchline.llm.texts import SLICE_BYTES, select_id_and_text, slice_batches
from touchline.llm.tokenizing import broadcast_vocabulary

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Bytes of text per lattice. All occurrences of a word within this window share the lattice.
_LATTICE_BYTES = 2**22

_SAMPLE_SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, lossless boolean"


def sample_segmentations(
    documents: DataFrame,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full ``text``, or all of them if fewer exist.

    Sampling is without replacement, proportional to the piece probabilities raised to the power ``alpha``.
    Results depend only on ``seed``, ``doc_id`` and the text, not on partitioning or retries. Output columns:

    - ``doc_id``, ``sample`` (zero-based index in draw order) and the piece ``ids``;
    - ``log_prob``: log probability of the segmentation among all segmentations of the text;
    - ``log_inclusion``: log inclusion probability. Weighting the samples by
      ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of an expectation over all segmentations;
    - ``lossless``: whether the text round-trips through decoding. This holds unless the model normalizes
      text or has no byte fallback.

    Null or empty text yields one sample with no ids. Duplicate rows get identical samples, and a null id
    is treated as a regular key. Other columns are ignored. Empty input produces an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    model = broadcast_vocabulary(
        documents.sparkSession, model_path, SENTENCEPIECE_MODEL_FILE
    )
    seeded_df = select_id_and_text(documents).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return seeded_df.mapInArrow(
        partial(_sample_batches, model, samples, alpha), _SAMPLE_SCHEMA
    )


def decode_pieces(
    df: DataFrame,
    ids_col: str = "ids",
    into: str = "text",
    model_path: str | None = None,
) -> DataFrame:
    """Decode the piece ids in ``ids_col`` to the text column ``into``, overwriting it if it exists.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes as the replacement character.
    """
    model = broadcast_vocabulary(df.sparkSession, model_path, SENTENCEPIECE_MODEL_FILE)
    processor = SentencePieceProcessor(model_proto=model.value)
    max_id = len(processor) - 1
    unk_id = processor.unk_id()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        return (pa.array(vocabulary.decode(batch), pa.string()) for batch in batches)

    valid_ids = transform(
        ids_col, lambda piece: when(piece.between(0, max_id), piece).otherwise(unk_id)
    )
    return df.withColumn(into, decode(coalesce(valid_ids, array()).cast("array<int>")))


def _sample_batches(
    model: Broadcast, samples: int, alpha: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    vocabulary = trie = None
    for batch in slice_batches(batches, _LATTICE_BYTES):
        vocabulary = vocabulary or Vocabulary(model.value)
        trie = trie or Trie(vocabulary)
        texts, seeds = batch["text"].to_pylist(), batch["seed"].to_numpy()
        lattice = Lattice(
            vocabulary,
            trie,
            pa.array(map(vocabulary.normalize, texts), pa.string()),
            alpha,
        )
        for start, stop in portions(lattice.stretches.bounds, SLICE_BYTES):
            search = GumbelSearch(
                lattice,
                lattice.stretches.of_texts(start, stop),
                seeds[start:stop],
                samples,
            )
            for sample_index, sample in enumerate(search.run()):
                row_indices = start + sample.texts
                ids = pack_lists(sample.ids, sample.bounds)
                decoded = zip(row_indices.tolist(), vocabulary.decode(ids), strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "sample": np.full(len(row_indices), sample_index, np.int32),
                        "ids": ids,
                        "log_prob": sample.log_prob,
                        "log_inclusion": sample.log_inclusion,
                        "lossless": np.array(
                            [text == texts[row] for row, text in decoded], bool
                        ),
                    }
                )
