"""Queries that run each operator on a full table in a data directory, using production settings."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    length,
    sha2,
    sort_array,
    when,
)

from touchline.llm.canonical import TEXT
from touchline.llm.jaccard import near_duplicate_groups
from touchline.llm.language import identify_languages, train_language_model
from touchline.llm.licenses import scan_licenses
from touchline.llm.neighbours import build_neighbour_graph, search_neighbours
from touchline.llm.packing import pack_documents
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.repetition import repetition_coverage
from touchline.llm.segmentation import sample_segmentations
from touchline.llm.storage import materialize
from touchline.llm.tables import (
    is_language_holdout,
    is_quality_holdout,
    read_corpus_table,
)
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.warc_archive import PAGE_ID, archive_pages
from touchline.llm.warc_source import read_warc
from touchline.operators.skew import salted_join
from touchline.sources.scratch import scratch_folder

# DuckDB equivalents, over views named after the tables: all of archived_pages and the repetition_report counts.
ARCHIVED_PAGES_SQL = (
    Path(__file__).with_name("archived_pages.sql").read_text(encoding="utf-8")
)
REPETITION_COUNTS_SQL = (
    Path(__file__).with_name("repetition_counts.sql").read_text(encoding="utf-8")
)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, then score and decode each one."""
    return sample_segmentations(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"), end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and summarize each page's record, resolving revisits to the original response payload."""
    folder = scratch_folder(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)

    def read_records(record_type: str, *columns: str) -> DataFrame:
        predicate = col("record_type") == record_type
        rows = read_warc(
            spark,
            folder,
            ["page_id", "record_type", *columns],
            {"page_id": PAGE_ID},
            predicate,
        )
        return rows.withColumn("page_id", col("page_id").cast("long"))

    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(payload_columns)
        .drop("payload")
    )
    revisits = materialize(
        read_records("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    targets = responses.select(
        "record_id", *payload_columns, col("page_id").alias("refers_to")
    ).distinct()
    resolved = salted_join(revisits, targets, ["record_id"], "left")
    all_records = resolved.unionByName(responses, allowMissingColumns=True)
    return all_records.select("page_id", *payload_columns, "record_type", "refers_to")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition_coverage(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_language_holdout()
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_neighbours(
        build_neighbour_graph(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_quality_holdout()
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's location and token id checksum."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, end_id=2)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the licence matching its full text, and all licences detected."""
    is_full_text = col("scope") == TEXT
    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .groupBy("doc_id")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.max(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
