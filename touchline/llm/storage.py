"""Intermediate tables on shared cluster storage that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.skew import estimate_size_bytes
from touchline.session import broadcast_bytes
from touchline.sources.folder import Folder
from touchline.sources.scratch import scratch_folder, shared_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Eager shuffle file cleanup is enabled for the write. Otherwise, an iterative job would leave the shuffle
    files of every iteration on executor disks until the next garbage collection.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    with Folder(spark, shared_folder(spark)).temporary() as temp_dir:
        yield lambda df: materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, and a sort-merge join otherwise."""
    can_broadcast = estimate_size_bytes(lookup_df) <= broadcast_bytes(
        lookup_df.sparkSession
    )
    return lookup_df.hint("broadcast" if can_broadcast else "merge")


def exclude_by_doc_id(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_df``, using a null-safe anti join."""
    return _join_on_doc_id(documents, excluded_df, "left_anti")


def filter_by_doc_id(documents: DataFrame, included_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``included_df``, using a null-safe semi join."""
    return _join_on_doc_id(documents, included_df, "left_semi")


def _join_on_doc_id(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    ids = with_join_hint(materialize(lookup_df.select("doc_id")))
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)
