"""Task count grows with table size while task size stays bounded. All match data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows
from tests.tables import create_arrow_table, match
from touchline.session import (
    SCAN_BYTES_CONF,
    tune_partition_sizes,
    shuffle_partition_count,
)
from touchline.sources.tables import read_table, table_path


@pytest.mark.parametrize("read", [read_table])
@pytest.mark.parametrize("table", ["raw_matches", "match_archive"])
def test_scan_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path_factory, read, table
):
    def get_max_partition_rows(num_matches):
        session = spark.newSession()
        data_dir = tmp_path_factory.mktemp("sized")
        session.conf.set(SCAN_BYTES_CONF, "20000")
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        rows = create_arrow_table(
            table, (match(f"H{i:05}", f"A{i:05}", 1, 0) for i in range(num_matches))
        )
        pq.write_table(rows, table_path(data_dir, table), row_group_size=100)
        partition_counts = (
            read(session, data_dir, table).groupBy(spark_partition_id()).count()
        )
        max_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        assert total_rows == num_matches
        return max_rows

    assert get_max_partition_rows(16_000) < 1.5 * get_max_partition_rows(4_000)


@pytest.mark.parametrize("read", [read_table])
def test_large_row_group_is_split_across_partitions_and_preserves_rows(
    spark, tmp_path_factory, read
):
    def get_max_partition_rows(num_matches):
        session = spark.newSession()
        data_dir = tmp_path_factory.mktemp("whole")
        session.conf.set(SCAN_BYTES_CONF, "10000")
        path = table_path(data_dir, "raw_matches")
        duplicated_rows = (
            match(f"H{i // 2:05}", f"A{i // 2:05}", 1, 0) for i in range(num_matches)
        )
        pq.write_table(
            create_arrow_table("raw_matches", duplicated_rows),
            path,
            row_group_size=num_matches,
        )
        df = read(session, data_dir, "raw_matches")
        assert_rows(df, spark.read.parquet(path).collect())
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert get_max_partition_rows(24_000) < 1.5 * get_max_partition_rows(8_000)


def test_tuning_scales_shuffle_partitions_and_sets_small_advisory_size(spark):
    session = spark.newSession()
    tune_partition_sizes(session, 2**30)
    tune_partition_sizes(session, 2**25)
    assert shuffle_partition_count(session) == 256
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        16 * 2**20
    )
    assert session.conf.get("spark.sql.files.openCostInBytes") == str(256 * 2**10)


@pytest.mark.parametrize("limit", [0, 2**30])
def test_tuning_is_noop_when_limit_is_disabled_or_not_exceeded(spark, limit):
    session = spark.newSession()
    session.conf.set(SCAN_BYTES_CONF, limit)
    original_conf = session.conf.getAll
    tune_partition_sizes(session, 2**30)
    assert session.conf.getAll == original_conf


def test_tuning_preserves_smaller_max_partition_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    tune_partition_sizes(session, 2**30)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
