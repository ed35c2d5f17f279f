"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import is_local_mode
from touchline.sources.folder import Folder


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for repeated reads or iterative use."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spilled(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write ``rows`` to temporary Parquet files, yield them read through ``spark``, and delete them on exit."""
    with Folder(spark, shared_folder(spark)).temporary() as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
