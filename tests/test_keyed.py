"""Bulk loads and large upserts on a bucketed table. All test data is synthetic."""

import itertools
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, collect_rows
from tests.reads import ReadCounter
from tests.tables import create_arrow_table, create_df, match, update
from touchline.jobs import corrections
from touchline.operators import skew
from touchline.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from touchline.sources import keyed
from touchline.sources.tables import literal_table, read_table, table_path
from touchline.sources.warehouse import Warehouse

SCHEMA = "name string, payload int"
EXISTING_ROWS = [(f"n{i}", i) for i in range(60)] + [
    (name, i % 7) for name in ("hot", "kept", None) for i in range(20)
]
NEW_ROWS = [("n1", -1), ("hot", -2), ("hot", -2), ("unknown", -3)]
KEYS = [("n1",), ("n2",), ("n2",), ("hot",), ("unknown",), (None,)]


@pytest.mark.parametrize("hot_rows", [4, 1000])
def test_large_upsert_shuffles_existing_rows_once(
    spark, target, monkeypatch, capsys, hot_rows
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    monkeypatch.setattr(keyed, "SLICE_ROWS", 5, raising=False)
    warehouse = Warehouse(session, target)
    table = keyed.KeyedTable("t", ["name"])
    table.create(warehouse, literal_table(session, EXISTING_ROWS, SCHEMA))
    original_write = warehouse.replace_partitions

    def explain_and_write(name, df, *args):
        df.explain("formatted")
        original_write(name, df, *args)

    monkeypatch.setattr(warehouse, "replace_partitions", explain_and_write)
    table.replace(
        warehouse,
        literal_table(session, NEW_ROWS, SCHEMA),
        literal_table(session, KEYS, "name string"),
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*payload", capsys.readouterr().out)) == 1
    )
    assert_rows(
        table.read(warehouse),
        [row for row in EXISTING_ROWS if row[:1] not in KEYS] + NEW_ROWS,
    )


def test_large_upsert_reads_existing_rows_only_twice(
    splitting_spark, target, monkeypatch
):
    warehouse = Warehouse(splitting_spark, target)
    table = keyed.KeyedTable("t", ["name"])
    table.create(warehouse, literal_table(splitting_spark, EXISTING_ROWS, SCHEMA))
    keys_df = literal_table(splitting_spark, KEYS, "name string")
    row_count = table.near(warehouse, keys_df).count()
    counter = ReadCounter(splitting_spark)
    scan = warehouse._scan
    monkeypatch.setattr(warehouse, "_scan", lambda *args: counter.watch(scan(*args)))
    table.replace(warehouse, literal_table(splitting_spark, NEW_ROWS, SCHEMA), keys_df)
    assert counter.rows == 2 * row_count


@pytest.mark.parametrize(("hot_rows", "max_hot_keys"), [(1000, 10), (4, 10), (4, 1)])
def test_passing_deleted_keys_does_not_change_result(
    spark, target, monkeypatch, hot_rows, max_hot_keys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    warehouse = Warehouse(session, target)
    table = keyed.KeyedTable("t", ["name"])
    table.create(warehouse, literal_table(session, EXISTING_ROWS, SCHEMA))
    keys_df, deleted_keys_df = (
        literal_table(session, keys, "name string")
        for keys in (KEYS, [("n2",), (None,)])
    )
    table.replace(
        warehouse, literal_table(session, NEW_ROWS, SCHEMA), keys_df, deleted_keys_df
    )
    assert_rows(
        table.read(warehouse),
        [row for row in EXISTING_ROWS if row[:1] not in KEYS] + NEW_ROWS,
    )


def test_large_batch_shuffles_each_update_once(spark, target, monkeypatch):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    raw_df = create_df(
        session,
        "raw_matches",
        [match(home, "B", 1, 0) for home in ("A", "A", "C", None, None)],
    )
    corrections.import_results(raw_df, target)
    shuffled_counts = []
    original_repartition = type(raw_df).repartition

    def count_and_repartition(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(raw_df), "repartition", count_and_repartition)
    batch = [
        update(1, 1, "A", "B", 2, 0),
        update(2, 1, "C", "B", withdrawn=True),
        update(2, 1, "", "B"),
    ]
    warehouse = corrections.merge_updates(
        create_df(session, "result_feed", batch * 2), target
    )
    merged_df = warehouse.read(corrections.RESULTS_TABLE).select(
        "hometeam", "fthg", "update_id"
    )
    assert_rows(
        merged_df, [("A", "2", 1), ("", None, 2), (None, "1", None), (None, "1", None)]
    )
    assert shuffled_counts == [
        raw_df.filter("hometeam IN ('A', 'C')").count() + len(batch)
    ]


def test_large_upserts_keep_null_and_malformed_keys_in_correct_buckets(
    splitting_spark, target, monkeypatch
):
    # A one-word Bloom filter produces many false positives, and those rows must be written back.
    monkeypatch.setattr(skew, "_BITMAP_WORDS", 1)
    key_schema = "name string, date_text string"
    table = keyed.KeyedTable.of_matches("t", ["name"])
    names = (None, "", "a", "b", "c", "d")
    dates = (None, "", "soon", "10/08/24", "17/08/24", "24/08/2024")
    all_keys = list(itertools.product(names, dates))
    schema = f"{key_schema}, payload int"
    warehouse, expected = (
        Warehouse(splitting_spark, target),
        [(*key, 0) for key in all_keys] * 2,
    )
    table.create(warehouse, literal_table(splitting_spark, expected, schema))
    for changed_keys in ([("unknown", None)], all_keys[::2], all_keys[::5]):
        new_rows = [(*key, None) for key in changed_keys[1::2]]
        table.replace(
            warehouse,
            literal_table(splitting_spark, new_rows, schema),
            literal_table(splitting_spark, changed_keys, key_schema),
        )
        expected = [row for row in expected if row[:2] not in changed_keys] + new_rows
        assert_rows(table.read(warehouse), expected)
    for key in all_keys[1::7]:
        bucket_rows = collect_rows(
            table.near(warehouse, literal_table(splitting_spark, [key], key_schema))
        )
        assert [row for row in bucket_rows if row[:2] == key] == [
            row for row in expected if row[:2] == key
        ]


@pytest.mark.parametrize(
    ("matches", "max_writer_rows", "shuffled"),
    [(400, 1000, False), (400, 100, True), (100, 1000, True)],
)
def test_import_skips_shuffle_when_results_fill_output_files(
    spark, tmp_path, target, monkeypatch, capsys, matches, max_writer_rows, shuffled
):
    monkeypatch.setattr(keyed, "FILE_ROWS", 10, raising=False)
    monkeypatch.setattr(keyed, "MAX_WRITER_ROWS", max_writer_rows, raising=False)
    arrow_table = create_arrow_table(
        "raw_matches", (match(f"H{i % 90}", "A", 1, 0) for i in range(matches))
    )
    pq.write_table(arrow_table, table_path(tmp_path, "raw_matches"))
    raw_df = read_table(spark, tmp_path, "raw_matches")
    original_write = Warehouse.replace_partitions

    def explain_and_write(warehouse, name, df, *args):
        df.explain()
        original_write(warehouse, name, df, *args)

    monkeypatch.setattr(Warehouse, "replace_partitions", explain_and_write)
    warehouse = corrections.import_results(raw_df, target)
    assert ("Exchange" in capsys.readouterr().out) == shuffled
    table = keyed.KeyedTable.of_matches(corrections.RESULTS_TABLE)
    team_df = raw_df.filter("hometeam = 'H7'")
    assert_rows(table.read(warehouse).drop("update_id"), raw_df.collect())
    assert (
        table.near(warehouse, team_df).filter("hometeam = 'H7'").count()
        == team_df.count()
    )
