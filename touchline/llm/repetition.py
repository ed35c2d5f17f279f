"""Quality rules based on duplicate lines and n-grams within a document.

The default thresholds come from Rae et al., "Scaling language models", 2021, table A1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    mix64,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
    unpack_bytes,
)
from touchline.llm.texts import (
    select_id_and_text,
    is_word_byte,
    find_runs,
    slice_batches,
    hash_spans,
)

SYMBOLS = b"#*$%&|<>"

# ``n_repeat_words`` counts the words in repeated windows of this length.
REPEAT_WINDOW = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to be kept. Coverage is a fraction of the characters in words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def repetition_coverage(
    documents: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics and apply the rules to each ``doc_id, text`` row, in one pass with no shuffle.

    Words are separated by ASCII whitespace and lines by line feeds. Both are compared by 64-bit hash, without
    normalization. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any occurrence of a three-word window that occurs more than once;
    - ``base_failed``: the text has too few words or too high a fraction of repeated words;
    - ``kept``: ``base_failed`` is false and no coverage exceeds its threshold;
    - ``line_coverage`` and ``ngram_coverage_<n>``: the fraction of ``word_chars`` in lines or n-grams that
      duplicate an earlier one. Characters in overlapping n-grams are counted once.

    A null, empty or blank text has all-zero metrics and so fails the minimum word count. Duplicate rows and
    null ids each produce a row, other columns are ignored, and empty input returns no rows.
    """
    rules = rules or RepetitionRules()
    lengths = sorted(rules.max_ngram_coverage)
    if lengths and lengths[0] < 2:
        raise ValueError("an n-gram has at least two words")
    count_columns = [*_COUNT_COLUMNS, *(f"dup_chars_{n}" for n in lengths)]
    schema = ", ".join(f"{name} long" for name in ("doc_id", *count_columns))
    counts = select_id_and_text(documents).mapInArrow(
        partial(_count_batches, lengths, count_columns), schema
    )

    def compute_coverage(column: str) -> Column:
        return col(column) / greatest("word_chars", lit(1))

    coverages = [
        ("line_coverage", compute_coverage("dup_line_chars"), rules.max_line_coverage)
    ]
    for n in lengths:
        coverages.append(
            (
                f"ngram_coverage_{n}",
                compute_coverage(f"dup_chars_{n}"),
                rules.max_ngram_coverage[n],
            )
        )
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    base_failed = (word_count < rules.min_words) | (
        100 * repeat_count > rules.max_repeat_word_percent * word_count
    )
    passes_rules = ~base_failed
    for _, coverage, threshold in coverages:
        passes_rules &= coverage <= threshold
    return counts.select(
        "doc_id",
        *_COUNT_COLUMNS[:-1],
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *(coverage.alias(name) for name, coverage, _ in coverages),
    )


def _count_batches(
    lengths: Sequence[int], names: list[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = _count_repetitions(*unpack_bytes(batch["text"]), lengths)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]} | {name: counts[name] for name in names}
        )


def _count_repetitions(
    data: np.ndarray, bounds: np.ndarray, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    is_word = is_word_byte(data)
    words = find_runs(is_word, bounds)
    lines = find_runs(data != ord("\n"), bounds)
    is_word_char_start = is_word & (data & 0xC0 != 0x80)
    word_chars = np.add.reduceat(is_word_char_start, words.starts, dtype=np.int64)
    line_chars = np.add.reduceat(is_word_char_start, lines.starts, dtype=np.int64)
    _, is_duplicate_line = _flag_duplicates(
        hash_spans(data, lines), bounds_to_row_indices(lines.bounds)
    )
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(word_chars, words.bounds),
        "n_symbols": row_sums(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), bounds
        ),
        "n_dup_lines": row_sums(is_duplicate_line & (line_chars > 0), lines.bounds),
        "dup_line_chars": row_sums(line_chars * is_duplicate_line, lines.bounds),
    }

    def build_coverage_mask(starts: np.ndarray, n: int) -> np.ndarray:
        mask = np.zeros(len(word_chars), bool)
        for offset in range(n):
            mask[starts + offset] = True
        return mask

    max_n = max([REPEAT_WINDOW, *lengths])
    for n, repeated_starts, duplicate_starts in _find_repeated_ngrams(
        hash_spans(data, words), words.bounds, max_n
    ):
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = row_sums(
                build_coverage_mask(repeated_starts, n), words.bounds
            )
        if n in lengths:
            counts[f"dup_chars_{n}"] = row_sums(
                word_chars * build_coverage_mask(duplicate_starts, n), words.bounds
            )
    return counts


def _find_repeated_ngrams(
    word_hashes: np.ndarray, bounds: np.ndarray, max_n: int
) -> Iterator[tuple]:
    """For n from 2 to ``max_n``, yield n, all repeated n-gram starts, and those excluding first occurrences.

    Each n-gram's rolling hash extends that of its prefix. An n-gram can only repeat if its prefix does, so
    unique n-grams are pruned at each step.
    """
    starts = np.arange(len(word_hashes))
    row_indices = bounds_to_row_indices(bounds)
    hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= bounds[row_indices + 1]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        is_repeated, is_duplicate = _flag_duplicates(hashes, row_indices)
        yield n, starts[is_repeated], starts[is_duplicate]
        starts = starts[is_repeated]
        row_indices = row_indices[is_repeated]
        hashes = hashes[is_repeated]


def _flag_duplicates(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once in their row, and hashes seen earlier in that row."""
    keys = hashes + mix64(row_indices)
    order = np.argsort(keys)
    run_bounds = find_run_bounds(keys[order])
    sizes = np.diff(run_bounds)
    is_repeated = np.empty(len(keys), bool)
    is_duplicate = np.ones(len(keys), bool)
    is_repeated[order] = np.repeat(sizes > 1, sizes)
    is_duplicate[np.minimum.reduceat(order, run_bounds[:-1])] = False
    return is_repeated, is_duplicate
