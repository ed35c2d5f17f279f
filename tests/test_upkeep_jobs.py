"""Backfills, season rollovers and merges tolerate interruptions, reruns and out-of-order batches."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import create_df, match, update
from touchline.jobs import archive, corrections
from touchline.operators.feed import MATCH_KEY, RAW_SCORE_COLUMNS
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


def files_by_season(warehouse, table):
    return {
        Path(path).parent.name.removeprefix("season="): path
        for path in warehouse.read(table).inputFiles()
    }


@pytest.fixture
def stop_at_release(monkeypatch):
    """Make the first attempt to commit a given release fail."""
    original_commit = Warehouse.commit
    failing_releases = set()

    def commit_or_fail(warehouse, **labels):
        if warehouse.release + 1 in failing_releases:
            failing_releases.clear()
            raise InterruptedError
        original_commit(warehouse, **labels)

    monkeypatch.setattr(Warehouse, "commit", commit_or_fail)
    return failing_releases.add


def test_backfill_resumes_and_rebuilds_single_seasons(spark, target, stop_at_release):
    table_name = "fct_league_standings"
    seasons = ("0001", "0102", "9900")
    archive_df = create_df(
        spark,
        "match_archive",
        [match("A", "B", 1, 0, season=season) for season in seasons],
    )
    stop_at_release(2)
    with pytest.raises(InterruptedError):
        archive.backfill_seasons(archive_df, target, seasons_per_step=2)
    committed_files = files_by_season(Warehouse(spark, target), table_name)
    assert set(committed_files) == {"0001", "0102"}

    resumed_files = files_by_season(
        archive.backfill_seasons(archive_df, target, seasons_per_step=2), table_name
    )
    assert committed_files.items() < resumed_files.items()

    corrected_df = create_df(
        spark,
        "match_archive",
        [match("A", "B", 0, 1, season=season) for season in seasons],
    )
    rebuilt = archive.backfill_seasons(corrected_df, target, ["0102"], rebuild=True)
    assert {
        season
        for season, _ in files_by_season(rebuilt, table_name).items()
        - resumed_files.items()
    } == {"0102"}
    leaders_df = rebuilt.read(table_name).filter("rank = 1").select("season", "team")
    assert_rows(leaders_df, [("0001", "A"), ("0102", "B"), ("9900", "A")])


def test_rollover_overwrites_only_closing_season_for_snapshot_leagues(
    spark, target, stop_at_release
):
    archive_rows = [
        match("Old", "B", season="2324"),
        match("Outdated", "B"),
        match("Other", "B", league="L2"),
    ]
    snapshot_df = create_df(spark, "raw_matches", [match("New", "B", notes="kept")] * 2)
    original_files = files_by_season(
        archive.import_archive(create_df(spark, "match_archive", archive_rows), target),
        archive.ARCHIVE_TABLE,
    )
    stop_at_release(2)
    with pytest.raises(InterruptedError):
        archive.roll_over_season(snapshot_df, target, dt.date(2025, 7, 31))
    assert (
        files_by_season(Warehouse(spark, target), archive.ARCHIVE_TABLE)
        == original_files
    )

    for deleted in (1, 2):
        assert_rows(
            archive.roll_over_season(snapshot_df, target, dt.date(2025, 7, 31)),
            [("2425", "L1", 2, deleted)],
        )
        warehouse = Warehouse(spark, target)
        assert_rows(
            warehouse.read(archive.ARCHIVE_TABLE).select("season", "hometeam", "notes"),
            [
                ("2324", "Old", None),
                ("2425", "Other", None),
                *[("2425", "New", "kept")] * 2,
            ],
        )
        assert (
            files_by_season(warehouse, archive.ARCHIVE_TABLE)["2324"]
            == original_files["2324"]
        )


def test_every_archived_row_is_kept_or_quarantined(spark, awkward_data, target):
    archive_df = read_table(spark, awkward_data, "match_archive")
    warehouse = archive.clean_archive(archive_df, target)
    reason_counts = dict(
        collect_rows(warehouse.read(archive.QUARANTINE_TABLE).groupBy("reason").count())
    )
    valid_count = warehouse.read(archive.CLEAN_TABLE).agg(F.sum("n_rows")).first()[0]
    assert set(reason_counts) == {"no_team", "bad_date"}
    assert valid_count + sum(reason_counts.values()) == archive_df.count()


def test_overlapping_out_of_order_batches_match_single_merge(
    splitting_spark, awkward_data, target
):
    raw_df, feed_df = (
        read_table(splitting_spark, awkward_data, name)
        for name in ("raw_matches", "result_feed")
    )
    corrections.import_results(raw_df, target, with_standings=True)
    for predicate in (
        "update_id > 600",
        "update_id < 300",
        "update_id BETWEEN 200 AND 700",
        "update_id < 300",
    ):
        warehouse = corrections.merge_updates(feed_df.filter(predicate), target)
    merged_df = warehouse.read(corrections.RESULTS_TABLE)
    assert merged_df.columns == [*raw_df.columns, "update_id"]
    assert merged_df.filter("league_code IS NULL OR extracted_at IS NULL").isEmpty()
    assert_matches_sql(
        merged_df.select(*MATCH_KEY, *RAW_SCORE_COLUMNS, "update_id"),
        "merge_result_feed",
        awkward_data,
    )
    assert_matches_sql(
        warehouse.read(corrections.STANDINGS_TABLE),
        "incremental_standings",
        awkward_data,
    )
    null_key_df = feed_df.filter(
        "date_text IS NULL OR hometeam IS NULL OR awayteam IS NULL"
    ).distinct()
    assert_rows(warehouse.read(corrections.QUARANTINE_TABLE), collect_rows(null_key_df))


def test_late_stale_update_does_not_undo_withdrawal(spark, target):
    raw_df = create_df(
        spark,
        "raw_matches",
        [match("A", "B", 1, 0), match("C", "D", 0, 0, league="L2")],
    )
    corrections.import_results(raw_df, target, with_standings=True)
    for update_row in (
        update(2, 10, "A", "B", withdrawn=True),
        update(1, 5, "A", "B", 3, 0),
    ):
        warehouse = corrections.merge_updates(
            create_df(spark, "result_feed", [update_row]), target
        )
    standings_df = warehouse.read(corrections.STANDINGS_TABLE)
    assert_rows(
        standings_df.select("league", "team", "rebuilt"),
        [("L2", "C", False), ("L2", "D", False)],
    )
