"""A quality classifier: pooled random-indexing word vectors, scored by a small calibrated network."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from touchline.llm.arrays import Batches, pack_bytes, unpack_bytes
from touchline.llm.network import Network, fit_network
from touchline.llm.texts import select_id_and_text, slice_batches
from touchline.llm.word_vectors import (
    learn_word_vectors,
    pool_word_vectors,
    pooled_weights,
)


class QualityModel(NamedTuple):
    """A word vector table (8 MB by default) and the network that scores the pooled vectors."""

    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    hidden: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all documents, then train the network on the labelled ones.

    ``labels`` has ``doc_id`` and ``quality``. Values other than 0 and 1, null ids and ids without a document
    are ignored; conflicting labels for an id resolve to the lower one. The network is fitted on the driver,
    on at most ``max_examples`` labelled documents sampled by a hash of their id. If either class has no
    examples, the network gives every text the same score, which is 0.5 if there are no examples at all.
    """
    texts = select_id_and_text(documents)
    table = learn_word_vectors(texts)
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = labels_by_doc.agg(F.min("quality").cast("long").alias("label"))
    sample_key = xxhash64(lit(seed), "doc_id")
    matched_labels = doc_labels.join(
        texts.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_docs = texts.join(
        broadcast(matched_labels.orderBy(sample_key).limit(max_examples)), "doc_id"
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table)
    pooled = sampled_docs.mapInArrow(
        partial(_pool_examples, broadcast_table),
        "doc_id long, label long, features binary",
    )
    # Reapply the limit because duplicate document ids can fan out the join.
    examples = pooled.orderBy(sample_key, "features").limit(max_examples).toArrow()
    feature_weights = pooled_weights(table)
    features = (
        unpack_bytes(examples["features"].combine_chunks())[0]
        .view("f4")
        .reshape(-1, len(feature_weights))
    )
    network = fit_network(
        features, examples["label"].to_numpy(), hidden, steps, seed, feature_weights
    )
    return QualityModel(table, network)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, the probability of label 1 as ``score``, and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text. Null, empty or blank texts score 0. Duplicate rows and null ids
    each produce a row, other columns are ignored, and empty input returns no rows.
    """
    table = documents.sparkSession.sparkContext.broadcast(model.word_vectors)
    scores = select_id_and_text(documents).mapInArrow(
        partial(_score_batches, table, model.network), "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _pool_examples(table: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = pool_word_vectors(table.value, batch["text"])
        packed = pack_bytes(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], "features": packed}
        )


def _score_batches(
    table: Broadcast, network: Network, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = pool_word_vectors(table.value, batch["text"])
        scores = network.probabilities(features) * features.any(axis=1)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
