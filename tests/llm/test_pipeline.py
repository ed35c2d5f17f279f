"""Tests for the pipeline stages that turn documents into packed sequences."""

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    encode_texts,
    unpack_token_ids,
    split_words,
)
from touchline.llm.stages import keep_one_of_each_group
from touchline.llm.storage import materialize
from touchline.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def write_corpus_tables(spark, data_dir, documents, labels):
    create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    # Generate clean synthetic text, and low-quality text with symbols inserted between the words.
    clean = {i: generate_text(40 + 3 * i, i) for i in range(80)} | {
        80: generate_text(30_000, 80)
    }
    low_quality = {
        100 + i: " $$$ ".join(split_words(generate_text(40 + 6 * i, -1 - i)))
        for i in range(40)
    }
    unknown_language = {200: None, 201: "", 202: "12 34 !!"}
    duplicates = {300: clean[50], 301: f"{clean[60]} end"}
    texts = clean | low_quality | unknown_language | duplicates
    documents = [
        (doc_id, text, "xx" if doc_id % 7 else None) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality] + [
        (200, None)
    ]
    data_dir = write_corpus_tables(spark, tmp_path, documents, labels)

    df = source_df = spark.read.parquet(table_path(data_dir, "documents"))
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES,
        (unknown_language, low_quality, duplicates),
        strict=False,
    ):
        df = materialize(stage(spark, df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped
        }
        assert df.dtypes == source_df.dtypes
        assert sorted(collect_rows(df.select("doc_id", "text"))) == sorted(
            texts.items()
        )
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )
    expected = [
        token for ids in encode_texts(list(clean.values())) for token in (*ids, 0)
    ]
    assert unpack_token_ids(b"".join(piece.ids for piece in pieces)) == expected


def test_deduplication_keeps_one_row_per_group(spark, tmp_path):
    text_a, text_b, text_c, text_d = (generate_text(60, seed) for seed in range(4))
    unique_rows = [
        (1, text_a, "aa"),
        (None, text_b, None),
        (3, text_c, "aa"),
        (3, text_d, "aa"),
        (4, None, "aa"),
    ]
    documents = create_df(
        spark,
        [(1, text_a, "zz"), (2, text_a, "aa"), (5, None, "aa"), *unique_rows * 3],
        DOCUMENTS_SCHEMA,
    )
    deduplicated_df = keep_one_of_each_group(spark, documents, str(tmp_path))
    assert deduplicated_df.dtypes == documents.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [*unique_rows, (5, None, "aa")],
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path, [], []))
        )
        == []
    )
