"""Live views match their batch SQL regardless of feed batching, ordering, duplicates or interruptions."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_rows
from tests.tables import (
    create_arrow_table,
    day_text,
    create_df,
    match,
    update,
    write_tables,
)
from touchline.concurrency import map_concurrently
from touchline.sources.tables import read_table, table_path
from touchline.sources.warehouse import Warehouse
from touchline.streaming import monitoring, results
from touchline.streaming.runner import process_available, follow, read_feed

VIEWS = {
    "stream_ingest_feed": monitoring.StagedUpdates,
    "stream_standings": results.Standings,
    "stream_team_form": results.TeamForm,
    "stream_goals_trend": results.GoalsTrend,
    "stream_upsets": results.Upsets,
    "stream_overdue_results": monitoring.OverdueResults,
    "stream_matchday_sessions": monitoring.MatchdaySessions,
    "stream_feed_lateness": monitoring.FeedLateness,
}


@pytest.fixture
def inbox(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    return feed_dir


def write_update_batch(inbox: Path, updates) -> None:
    file_index = len(list(inbox.iterdir()))
    pq.write_table(updates, inbox / f".{file_index}")
    (inbox / f".{file_index}").rename(inbox / f"{file_index}.parquet")


def test_views_handle_out_of_order_updates_and_restarts(
    spark, awkward_data, inbox, tmp_path, monkeypatch
):
    unordered_updates = pq.read_table(table_path(awkward_data, "result_feed"))
    for start, length in ((0, 300), (300, 150), (450, None)):
        write_update_batch(inbox, unordered_updates.slice(start, length))

    # Each view's second batch fails twice: before the warehouse commit, then after it but before Spark records it.
    original_commit = Warehouse.commit
    commit_before_failure = {name: [False, True] for name in VIEWS}

    def flaky_commit(warehouse, **labels):
        pending_failures = commit_before_failure[Path(warehouse.root).name]
        should_fail = labels["batch_id"] == 1 and bool(pending_failures)
        if not should_fail or pending_failures.pop(0):
            original_commit(warehouse, **labels)
        if should_fail:
            raise InterruptedError

    def check_view(name):
        view_args = (
            [read_table(spark, awkward_data, "raw_matches")]
            if name == "stream_upsets"
            else []
        )
        view = VIEWS[name](*view_args)
        feed_df = read_feed(spark, inbox, files_per_batch=1)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                process_available(view, feed_df, tmp_path / name)
        assert_matches_sql(
            process_available(view, feed_df, tmp_path / name), name, awkward_data
        )
        assert Warehouse(spark, tmp_path / name).release == 3

    monkeypatch.setattr(Warehouse, "commit", flaky_commit)
    map_concurrently(spark, check_view, VIEWS)


@pytest.fixture
def running(spark, inbox, target):
    """Yield a factory that starts a view and returns a function to process updates and collect selected columns."""
    queries = []

    def start_view(view, *columns):
        queries.append(
            follow(view, read_feed(spark, inbox), target, every="100 milliseconds")
        )

        def process_batch(*updates):
            write_update_batch(inbox, create_arrow_table("result_feed", updates))
            queries[-1].processAllAvailable()
            return sorted(
                collect_rows(view.read(Warehouse(spark, target)).select(*columns))
            )

        return process_batch

    yield start_view
    for query in queries:
        query.stop()


def test_correction_retracts_previous_score(running):
    process_batch = running(results.Standings(), "team", "points", "goals_for")
    assert process_batch(update(1, 1, "A", "B", 2, 0)) == [("A", 3, 2), ("B", 0, 0)]
    assert process_batch(update(2, 2, "A", "B")) == [("A", 0, None), ("B", 0, None)]
    assert process_batch(update(3, 3, "A", "B", withdrawn=True)) == []


def test_withdrawal_restores_sixth_latest_match_to_form(running):
    process_batch = running(results.TeamForm(), "team", "form_last_5")
    wins = [
        update(day, day, "A", f"Rival {day}", 1, 0, f"{day}/8/24")
        for day in range(2, 7)
    ]
    assert process_batch(update(1, 1, "A", "B", 0, 0, "1/8/24"), *wins) == [
        ("A", "WWWWW")
    ]
    assert process_batch(
        update(7, 7, "A", "Rival 4", date="4/8/24", withdrawn=True)
    ) == [("A", "WWWWD")]
    assert process_batch(update(8, 8, "A", "B", date="1/8/24", withdrawn=True)) == []


def test_late_update_merges_two_sessions(running):
    process_batch = running(monitoring.MatchdaySessions(), "updates")
    assert (
        process_batch(
            update(1, 1, "A", "B"), update(2, 13, "A", "B"), update(3, 40, "A", "B")
        )
        == [(1,)] * 3
    )
    assert process_batch(update(4, 7, "A", "B"), update(1, 1, "A", "B")) == [(1,), (3,)]


def test_only_result_within_deadline_clears_overdue_flag(running):
    process_batch = running(monitoring.OverdueResults(), "update_id")
    assert (
        process_batch(
            update(1, 0, "A", "B"), update(2, 0, "C", "D"), update(3, 120, None, None)
        )
        == []
    )
    assert process_batch(update(4, 121, "A", "B", 1, 0)) == [(1,), (2,)]
    assert process_batch(update(5, 120, "C", "D", 1, 0)) == [(1,)]


def test_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    fixtures = [
        {
            "home": f"A{league}",
            "away": f"B{league}",
            "date": day_text(7 * week),
            "league": f"L{league}",
        }
        for league in range(40)
        for week in range(7)
    ]
    initial_updates = [
        update(i, 0, home_goals=1, away_goals=0, **fixture)
        for i, fixture in enumerate(fixtures)
    ]
    # Repeatedly correct, withdraw and restore a single match.
    later_updates = [
        update(
            1000 + hour,
            hour,
            home_goals=hour % 3,
            away_goals=1,
            withdrawn=hour % 4 == 0,
            **fixtures[5],
        )
        for hour in range(1, 18)
    ]
    raw_matches = [match(bk1h=6.0, **fixture) for fixture in fixtures]
    data_dir = write_tables(
        tmp_path, result_feed=initial_updates + later_updates, raw_matches=raw_matches
    )
    original_read = Warehouse.read
    files_read = defaultdict(set)

    def read_and_track_files(warehouse, *args):
        df = original_read(warehouse, *args)
        files_read[warehouse.root].update(df.inputFiles())
        return df

    def check_view(name):
        view_args = (
            [read_table(spark, data_dir, "raw_matches")]
            if name == "stream_upsets"
            else []
        )
        view = VIEWS[name](*view_args)
        warehouse = Warehouse(spark, tmp_path / name)

        def apply_updates(updates):
            view.apply(warehouse, create_df(spark, "result_feed", updates))

        apply_updates(initial_updates)
        tables = [
            table_dir.name for table_dir in (tmp_path / name / "tables").iterdir()
        ]
        initial_files = {
            table: set(original_read(warehouse, table).inputFiles()) for table in tables
        }
        files_read[warehouse.root].clear()
        for feed_update in later_updates:
            apply_updates([feed_update])
        for table, files in initial_files.items():
            untouched_files = (files - files_read[warehouse.root]) & set(
                original_read(warehouse, table).inputFiles()
            )
            assert len(untouched_files) >= len(files) / 2 > 4
        assert_matches_sql(view.read(warehouse), name, data_dir)

    monkeypatch.setattr(Warehouse, "read", read_and_track_files)
    map_concurrently(
        spark,
        check_view,
        [name for name, view in VIEWS.items() if issubclass(view, results.ResultView)],
    )
