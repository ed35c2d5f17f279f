"""Corpus table access and holdout fold definitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from touchline.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_language_holdout() -> Column:
    """Return a predicate for the fixed 25% of ``doc_id`` values held out from language identification training."""
    return _in_fold(2, 4)


def is_quality_holdout() -> Column:
    """Return a predicate for the fixed 20% of ``doc_id`` values held out from quality classifier training."""
    return _in_fold(0, 5)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
