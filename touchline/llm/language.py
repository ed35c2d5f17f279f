"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.llm.arrays import Batches, sizes_to_bounds, row_sums
from touchline.llm.texts import select_id_and_text, slice_batches

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix (32 MB). With more languages, each gets fewer buckets.
MAX_CELLS = 2**23

# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B9)

_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """Naive Bayes model: sorted ``languages``, log priors and a language-by-bucket log probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    longest_ngram: int


def train_language_model(
    documents: DataFrame,
    longest_ngram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on n-gram counts from the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated per task, so the data shuffled and collected is bounded by the matrix size
    regardless of language skew. ``smoothing`` is the probability mass spread uniformly over all buckets,
    so that an unseen n-gram favours no language. Without labelled rows, the model has no languages.
    """
    labelled = select_id_and_text(documents, col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().take(MAX_CELLS // 256 + 1))
    )
    if len(doc_counts) > MAX_CELLS // 256:
        raise ValueError(
            f"lang has over {MAX_CELLS // 256} values, more than there are languages"
        )
    bits = min(bucket_bits, (MAX_CELLS // max(len(doc_counts), 1)).bit_length() - 1)
    count_ngrams = partial(_count_ngrams, list(doc_counts), longest_ngram, bits)
    totals = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    totals_table = totals.toArrow()
    counts = np.zeros((len(doc_counts), 2**bits), np.float32)
    counts.flat[totals_table["cell"].to_numpy()] = totals_table["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log((1 - smoothing) * frequencies + smoothing / 2**bits)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(list(doc_counts), np.log(priors), log_probs, longest_ngram)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language (``lang_pred``) and its posterior (``score``).

    Prediction uses only the text, ignoring case and treating non-letters as separators. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    by language name. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    matrix = documents.sparkSession.sparkContext.broadcast(model.log_probs)
    predict = partial(
        _predict_batches, model.languages, model.log_priors, matrix, model.longest_ngram
    )
    return select_id_and_text(documents).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with single spaces around runs of letters, and each text's bounds."""
    padded = [f" {text} " for text in texts.to_pylist()]
    bounds = sizes_to_bounds([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.full(distinct_code_points[-1] + 1, _SPACE, np.uint32)
    for code_point in distinct_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[bounds[:-1]] = True
    return code_points[keep_mask], sizes_to_bounds(row_sums(keep_mask, bounds))


def _build_ngram_matrices(
    texts: pa.Array, longest: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram counts in CSR form: one bucket index per occurrence, and row bounds."""
    code_points, bounds = _extract_letters(texts)
    hashes = np.zeros(len(code_points), np.uint32)
    in_bounds = np.ones(len(code_points), bool)
    for offset in range(longest):
        hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, -offset)) * _MULTIPLIER
        yield (hashes[in_bounds] >> 32 - bits).astype(np.intp), sizes_to_bounds(
            np.maximum(np.diff(bounds) - offset, 0)
        )
        in_bounds[np.maximum(bounds[1:] - 1 - offset, bounds[:-1])] = False


def _count_ngrams(
    languages: list[str], longest: int, bits: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << bits, np.int64)
    for batch in slice_batches(batches):
        row_offsets = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.intp)
            << bits
        )
        for buckets, bounds in _build_ngram_matrices(batch["text"], longest, bits):
            np.add.at(counts, buckets + np.repeat(row_offsets, np.diff(bounds)), 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _predict_batches(
    languages: list[str],
    log_priors: np.ndarray,
    matrix: Broadcast,
    longest: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*languages, UNDETERMINED])
    bits = matrix.value.shape[1].bit_length() - 1
    for batch in slice_batches(batches):
        predictions = np.full(len(batch), len(languages))
        scores = np.zeros(len(batch))
        has_letters = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if languages and has_letters.any():
            log_joint = np.repeat(log_priors[:, None], has_letters.sum(), axis=1)
            for buckets, bounds in _build_ngram_matrices(
                batch["text"].filter(has_letters), longest, bits
            ):
                log_joint += [
                    row_sums(log_probs.take(buckets), bounds, np.float64)
                    for log_probs in matrix.value
                ]
            predictions[has_letters] = log_joint.argmax(axis=0)
            scores[has_letters] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )
