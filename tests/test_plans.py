"""Physical plan checks for scans, shuffles and operators that must not appear."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import lit, to_date

from tests.tables import create_df, match
from touchline.operators import audits, drift, marts, ordering, page_views, reports
from touchline.operators.skew import lookup_join
from touchline.operators.staging import enrich_matches
from touchline.plans import inputs
from touchline.plans.dashboard import queries as dashboard
from touchline.sources.tables import literal_table, read_table
from touchline.sources.warehouse import Warehouse


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_team_totals_use_one_column_pruned_scan_and_one_shuffle(
    spark, sample_data, plan
):
    text = plan(marts.standings_totals(inputs.read_all_sides(spark, sample_data)))
    assert (
        steps(text, "Scan parquet"),
        steps(text, "Exchange"),
        steps(text, "HashAggregate"),
    ) == (1, 1, 2)
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: (.*)", text)[1]
    )
    assert scanned_columns == ["league", "hometeam", "awayteam", "fthg", "ftag", "ftr"]
    assert "Python" not in text


def test_league_filter_is_pushed_down_to_scan(spark, sample_data, plan):
    totals_df = marts.standings_totals(inputs.read_all_sides(spark, sample_data))
    assert "PushedFilters: [In(league, [A,B])]" in plan(
        reports.filter_leagues(totals_df, ["A", "B"])
    )


def test_form_applies_window_group_limit_before_single_shuffle(
    spark, sample_data, plan
):
    text = plan(
        marts.complete_form(
            marts.last_n_matches(inputs.read_all_sides(spark, sample_data))
        )
    )
    assert (steps(text, "WindowGroupLimit"), steps(text, "Exchange")) == (2, 1)


def test_finished_matches_parse_each_date_once(spark, sample_data, plan):
    assert (
        plan(
            inputs.read_finished_matches(spark, sample_data).select("match_date")
        ).count("RLIKE(date_text")
        == 1
    )


def test_page_views_share_one_scan_of_matches(spark, sample_data, plan):
    requests_df = read_table(spark, sample_data, "dashboard_requests")
    matches_df = inputs.read_dashboard_matches(spark, sample_data)
    text = plan(page_views.goals_trend(requests_df, matches_df, "week"))
    assert text.count("raw_matches.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", text)


def test_snapshot_comparison_does_not_partition_by_run(spark, sample_data, plan):
    df = read_table(spark, sample_data, "raw_matches").withColumn(
        "run_date", to_date("extracted_at")
    )
    text = plan(
        drift.snapshot_changes(df, [dt.date(2025, 4, 13), dt.date(2025, 4, 14)])
    )
    assert "hashpartitioning(source_run" not in text


def test_season_filter_prunes_published_partitions(spark, target, plan):
    warehouse = Warehouse(spark, target)
    warehouse.replace_partitions(
        "t",
        literal_table(spark, [("9900", 1), ("0001", 2)], "season string, n int"),
        "season",
    )
    assert re.search(
        r"PartitionFilters: .*0001", plan(warehouse.read("t").filter("season = '0001'"))
    )


def test_lookup_broadcast_depends_on_uncompressed_size(spark, tmp_path, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    session.range(20_000).withColumn("note", lit("x" * 1000)).write.parquet(
        str(tmp_path / "notes")
    )
    df = session.range(10)
    notes_df = session.read.parquet(str(tmp_path / "notes"))
    assert "Broadcast" not in plan(lookup_join(df, notes_df, ["id"]))
    assert "BroadcastHashJoin" in plan(
        lookup_join(df, notes_df.filter("id < 100"), ["id"])
    )


@pytest.mark.parametrize(
    "query", [dashboard.kpis_from_matches, dashboard.team_comparison]
)
def test_scope_join_reuses_aggregation_partitioning(spark, sample_data, plan, query):
    text = plan(query(spark, sample_data))
    assert "isnull(scope" not in text
    assert text.count("hashpartitioning(scope") == 2


def test_standings_page_reads_only_selected_leagues(
    spark, sample_data, plan, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        ordering, "checkpointed", lambda df: checkpointed_dfs.append(df) or df
    )
    dashboard.table_zones(spark, sample_data, ["A", "B"])
    assert "PushedFilters: [In(league, [A,B])]" in plan(checkpointed_dfs[0])


def test_recent_matches_are_repartitioned_between_join_and_sort(spark, plan):
    matches_df = enrich_matches(
        create_df(spark, "raw_matches", [match("A", "B", 1, 0)])
    )
    text = plan(
        page_views.recent_matches(
            page_views.create_request_table(spark, ["L1"]), matches_df
        )
    )
    sort_input_operators = re.findall(
        r"WindowGroupLimit \(\d+\)\n\W*Sort \(\d+\)\n\W*(\w+)", text
    )
    assert set(sort_input_operators) == {"Exchange"}


def test_distinct_counts_run_only_on_duplicate_match_keys(spark, plan):
    raw_df = create_df(
        spark,
        "raw_matches",
        [match("A", "B", 1, 0), match("A", "B", 2, 0), match("B", "A", 0, 0)],
    )
    duplicates_df = audits.duplicate_match_ids(raw_df)
    assert re.search(
        r"(?s)\) Filter\n[^\n]*\nCondition : [^\n]* > 1.*\) Expand\n",
        plan(duplicates_df),
    )
    assert [tuple(row)[1:] for row in duplicates_df.collect()] == [(2, 1, 2)]
