"""Tests for repetition coverage against SQL and pure Python reference implementations."""

import pyarrow.parquet as pq

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_duckdb,
    create_df,
    generate_text,
    split_words,
)
from touchline.llm import queries
from touchline.llm.repetition import RepetitionRules, repetition_coverage
from touchline.sources.tables import table_path


def compute_repetition_metrics(doc_id, text):
    words = split_words(text)
    thresholds = RepetitionRules().max_ngram_coverage
    num_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [line for i, line in enumerate(lines) if first_index[line] < i]

    def find_repeated_positions(n, skip):
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        repeated_starts = (
            starts[skip:] for starts in starts_by_ngram.values() if len(starts) > 1
        )
        return {
            start + offset
            for starts in repeated_starts
            for start in starts
            for offset in range(n)
        }

    num_repeated_words = len(find_repeated_positions(3, 0))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    line_coverage = sum(
        len(word) for line in duplicate_lines for word in split_words(line)
    ) / max(num_chars, 1)
    ngram_coverage = {
        n: sum(len(words[i]) for i in find_repeated_positions(n, 1)) / max(num_chars, 1)
        for n in thresholds
    }
    passes_filter = (
        not base_failed
        and line_coverage <= 0.2
        and all(ngram_coverage[n] <= thresholds[n] for n in thresholds)
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        num_chars,
        num_symbols,
        len(duplicate_lines),
        num_repeated_words,
    )
    return (
        doc_id,
        *counts,
        base_failed,
        passes_filter,
        line_coverage,
        *ngram_coverage.values(),
    )


def test_all_metrics_match_python_reference(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(200, seed, "ab"[: 1 + seed % 2]))
        for seed in range(10)
    ]
    rows += [
        (200 + num_words, f"{generate_text(120, 1)}\n{generate_text(num_words, 1)}")
        for num_words in range(0, 70, 4)
    ]
    assert_rows(
        repetition_coverage(create_df(spark, rows)),
        [compute_repetition_metrics(*row) for row in rows],
    )


def test_thresholds_are_inclusive(spark):
    words = [f"w{i:02d}" for i in range(100)]
    texts = [words[:49], words[:50], words[:90] + words[:10], words[:89] + words[:11]]
    texts += [words[:75] + words[:25], words[:74] + words[:26]]
    report = repetition_coverage(
        create_df(spark, list(enumerate(map(" ".join, texts))))
    )
    expected_flags = [
        (True, False),
        (False, True),
        (False, True),
        (False, False),
        (False, False),
        (True, False),
    ]
    assert (
        collect_rows(report.orderBy("doc_id").select("base_failed", "kept"))
        == expected_flags
    )


def test_sample_data_report_matches_sql_reference(spark, sample_data):
    documents = pq.read_table(table_path(sample_data, "documents"))
    expected = run_duckdb(queries.REPETITION_COUNTS_SQL, documents=documents)
    report = queries.repetition_report(spark, sample_data)
    assert_rows(report.select(expected.column_names), collect_rows(expected))


def test_coverage_handles_empty_input_and_null_text(spark):
    assert collect_rows(repetition_coverage(create_df(spark, []))) == []
    assert_rows(
        repetition_coverage(create_df(spark, [(1, None)])),
        [compute_repetition_metrics(1, None)],
    )
