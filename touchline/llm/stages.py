"""Pipeline stages that transform raw documents into training sequences.

Each stage takes a Spark session, the remaining documents and the data directory. Filter stages preserve
all input columns. They filter by ``doc_id``, so rejecting one row drops every row with the same id,
including when that id is null. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, min_by, struct, to_json

from touchline.llm.jaccard import near_duplicate_groups
from touchline.llm.language import identify_languages, train_language_model
from touchline.llm.packing import pack_documents
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.storage import filter_by_doc_id, materialize, exclude_by_doc_id
from touchline.llm.tables import (
    is_language_holdout,
    is_quality_holdout,
    read_corpus_table,
)

# Minimum probability required for a document's predicted language.
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on the ``data_dir`` corpus.

    If that corpus has no language labels, documents cannot be scored and all are kept.
    """
    corpus = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(corpus.filter(~is_language_holdout()))
    if not model.languages:
        return documents
    return exclude_by_doc_id(
        documents,
        identify_languages(documents, model).filter(col("score") < MIN_LANGUAGE_SCORE),
    )


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop low-quality documents, using a classifier trained on ``documents`` and the labels in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    scores = score_quality(documents, train_quality_model(documents, labels))
    return exclude_by_doc_id(documents, scores.filter("predicted = 0"))


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    groups = near_duplicate_groups(documents)
    canonical_df = exclude_by_doc_id(
        documents, groups.filter("NOT doc_id <=> component_id")
    )
    dup_ids = materialize(groups.groupBy("doc_id").count().filter("count > 1"))
    if dup_ids.isEmpty():
        return canonical_df
    dups = (
        filter_by_doc_id(canonical_df, dup_ids)
        .select(struct("*").alias("row"))
        .groupBy("row.doc_id", "row.text")
    )
    deduplicated_df = dups.agg(min_by("row", to_json("row")).alias("row")).select(
        "row.*"
    )
    return exclude_by_doc_id(canonical_df, dup_ids).union(deduplicated_df)


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position, token ids and checksum."""
    pieces = pack_documents(documents, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
