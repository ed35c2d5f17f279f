"""Releases are atomic, and partial overwrites affect only the specified partitions or keys."""

import errno
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.compare import assert_rows
from touchline.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from touchline.sources import warehouse as warehouse_module
from touchline.sources.keyed import KeyedTable
from touchline.sources.scratch import shared_folder, spilled
from touchline.sources.tables import literal_table
from touchline.sources.warehouse import TableNotFoundError, Warehouse


@pytest.fixture
def table(spark):
    return lambda *rows: literal_table(spark, rows, "key string, value int")


def test_commit_publishes_changes_atomically(spark, table, target):
    Warehouse(spark, target).publish({"one": table(("a", 1))})
    pre_commit_df = Warehouse(spark, target).read("one")
    writer = Warehouse(spark, target)
    writer.replace("one", table(("b", 2)).withColumn("extra", lit(True)))
    writer.append("two", table(("c", 3)))
    assert_rows(Warehouse(spark, target).read("one"), [("a", 1)])
    with pytest.raises(TableNotFoundError):
        Warehouse(spark, target).read("two")

    writer.commit(note="second")
    reader = Warehouse(spark, target)
    assert_rows(reader.read("one"), [("b", 2, True)])
    assert_rows(reader.read("two"), [("c", 3)])
    assert (reader.release, reader.labels) == (2, {"note": "second"})
    assert_rows(pre_commit_df, [("a", 1)])


def test_failed_write_publishes_nothing(spark, table, target):
    original_path = (
        Warehouse(spark, target).publish({"one": table(("a", 1))}).location("one")
    )
    failing_df = spark.range(3).select(
        raise_error(col("id").cast("string")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException):
        Warehouse(spark, target).publish({"one": table(("b", 2)), "two": failing_df})
    reader = Warehouse(spark, target)
    assert_rows(reader.read("one"), [("a", 1)])
    assert (
        reader.superseded_folders() and original_path not in reader.superseded_folders()
    )


def test_conflicting_commit_is_rejected(spark, table, target):
    first = Warehouse(spark, target)
    second = Warehouse(spark, target)
    first.publish({"one": table(("a", 1))})
    with pytest.raises(FileExistsError):
        second.publish({"one": table(("b", 2))})
    assert_rows(Warehouse(spark, target).read("one"), [("a", 1)])


def test_exactly_one_concurrent_writer_commits(spark, target):
    barrier = Barrier(MAX_CONCURRENT_JOBS, timeout=60)

    def try_commit(writer_id):
        warehouse = Warehouse(spark, target)
        barrier.wait()
        try:
            warehouse.commit(writer=writer_id)
        except FileExistsError:
            return False
        return True

    for _ in range(25):
        committed = map_concurrently(spark, try_commit, range(MAX_CONCURRENT_JOBS))
        assert sum(committed) == 1
        assert Warehouse(spark, target).labels == {"writer": committed.index(True)}
    assert len(list(Path(target, "releases").iterdir())) == 25


def test_conflicting_commit_is_rejected_without_hard_link_support(
    spark, target, monkeypatch
):
    def raise_unsupported(*_paths):
        raise OSError(errno.EOPNOTSUPP, "no links here")

    monkeypatch.setattr("os.link", raise_unsupported)
    first = Warehouse(spark, target)
    second = Warehouse(spark, target)
    first.commit(writer=1)
    with pytest.raises(FileExistsError):
        second.commit(writer=2)
    assert Warehouse(spark, target).labels == {"writer": 1}


def test_partition_overwrite_preserves_string_values_and_unaffected_files(
    spark, table, target
):
    warehouse = Warehouse(spark, target)
    warehouse.replace_partitions(
        "t", table(("0001", 1), ("", 2), ("a/b=%41", 3), ("gone", 4)), "key"
    )
    unaffected_files = {
        path for path in warehouse.read("t").inputFiles() if "key=0001" in path
    }
    warehouse.replace_partitions("t", table(("a/b=%41", 5), ("", 6)), "key", ["gone"])
    assert_rows(warehouse.read("t"), [("0001", 1), ("", 6), ("a/b=%41", 5)])
    assert warehouse.partitions("t") == {"0001", "", "a/b=%41"}
    assert unaffected_files and unaffected_files <= set(
        warehouse.read("t").inputFiles()
    )


def test_rows_are_replaced_by_key(spark, table, target):
    batches = [
        {"a": [1, 1], None: [2], "c": [3]},
        {"a": [4]},
        {None: [], "d": [5]},
        {"a": []},
        {"a": [6], None: [7]},
    ]
    expected = {}
    for batch in batches:
        warehouse = Warehouse(spark, target)
        df = table(*((key, value) for key, values in batch.items() for value in values))
        KeyedTable("t", ["key"]).replace(
            warehouse, df, table(*((key, 0) for key in batch)).select("key")
        )
        warehouse.commit()
        expected |= batch
        assert_rows(
            warehouse.read("t"),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert len(warehouse.read("t").inputFiles()) == len(warehouse.partitions("t")) > 1


def test_spill_writes_to_shared_folder_and_cleans_up_on_exit(spark, table):
    with spilled(table(("a", 1)), spark) as df:
        assert_rows(df, [("a", 1)])
        spill_path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert spill_path.is_relative_to(shared_folder(spark).removeprefix("file:"))
    assert not spill_path.exists()


def test_appends_are_compacted_to_max_layers(spark, table, target, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_LAYERS", 2)
    for value in range(5):
        warehouse = Warehouse(spark, target)
        warehouse.append("t", table(("a", value)))
        warehouse.commit()
    assert_rows(warehouse.read("t"), [("a", value) for value in range(5)])
    assert len({Path(path).parent for path in warehouse.read("t").inputFiles()}) == 2


def test_warehouse_opens_latest_release(spark, target):
    for release in range(20):
        warehouse = Warehouse(spark, target)
        assert warehouse.release == release
        warehouse.commit()
