"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import archive, corrections, marts, refresh, relational
from touchline.jobs.dashboard import Dashboard
from touchline.operators import ingest
from touchline.operators.validation import ValidationError, blocking_files
from touchline.plans.directory import discover_queries
from touchline.session import DATABASE_URL_CONF, build_session
from touchline.sources import catalog, landing
from touchline.sources.database import EMBEDDED_URL, Database
from touchline.sources.warehouse import TableNotFoundError, Warehouse
from touchline.streaming import arrivals, monitoring, results, runner

log = logging.getLogger(__name__)

LIVE_VIEWS = {
    "staged-updates": monitoring.StagedUpdates,
    "standings": results.Standings,
    "team-form": results.TeamForm,
    "goals-trend": results.GoalsTrend,
    "overdue-results": monitoring.OverdueResults,
    "matchday-sessions": monitoring.MatchdaySessions,
    "feed-lateness": monitoring.FeedLateness,
}

OPTIONS = {
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": LIVE_VIEWS},
    "table": {"help": "the table's name"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--landing": {"required": True, "help": "the landing folder"},
    "--target": {"required": True, "help": "the folder of the published tables"},
    "--raw": {"required": True, "help": "raw matches of one season, in Parquet"},
    "--archive": {
        "required": True,
        "help": "raw matches with a season column, in Parquet",
    },
    "--feed": {"required": True, "help": "result updates, in Parquet"},
    "--downloads": {"required": True, "help": "a download log, in Parquet"},
    "--snapshot": {"help": "a raw snapshot; by default that of the published run"},
    "--leagues": {
        "help": "the leagues to load, in Parquet; by default six European ones"
    },
    "--run-date": {
        "type": dt.date.fromisoformat,
        "default": dt.date.today(),
        "help": "by default today",
    },
    "--closing-date": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "the season's last day",
    },
    "--environment": {
        "choices": catalog.MART_SCHEMAS,
        "default": "prod",
        "help": "decides the marts' schema",
    },
    "--every": {
        "help": "keep running and look this often, like '1 minute'; by default stop when caught up"
    },
    "--batch-files": {
        "type": int,
        "help": "the most feed files to take into one micro-batch",
    },
    "--season": {
        "action": "append",
        "help": "a season to build, like 2324; by default all",
    },
    "--test": {"action": "store_true", "help": "run the data tests after publishing"},
    "--database": {
        "action": "store_true",
        "help": "use the database that the session's settings name",
    },
    "--schema": {"help": "the database's schema for the marts; by default its own"},
    "--rebuild": {"action": "store_true", "help": "build published seasons again"},
    "--league": {"action": "append", "help": "a league to select; by default all"},
    "--teams": {
        "nargs": 2,
        "default": (None, None),
        "metavar": "TEAM",
        "help": "two teams to compare",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
}

_DATABASE = ("--database", "--schema")

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_leagues(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.leagues) if args.leagues else None


def _get_database(spark: SparkSession) -> Database:
    database = Database.of_session(spark)
    if database.url == EMBEDDED_URL:
        log.warning(
            "%s is not set, so the database will end with this process",
            DATABASE_URL_CONF,
        )
    return database


@_register_command("query", "query", "--data", "--output", "--rows")
def _run_query(spark, args):
    """Run a named query on a folder of input tables."""
    result_df = discover_queries()[args.query](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


@_register_command("land", "--downloads", "--landing")
def _land_downloads(spark, args):
    """Unpack a download log into a landing folder."""
    landing.land_downloads(spark.read.parquet(args.downloads), args.landing)


@_register_command("mark-complete", "--landing", "--run-date")
def _mark_complete(spark, args):
    """Mark all downloads for a run as complete."""
    landing.mark_complete(spark, args.landing, args.run_date)


@_register_command("ingest-report", "--landing", "--run-date", "--leagues", "--rows")
def _show_ingest_report(spark, args):
    """Print a run's ingestion status for each league, problems first."""
    leagues_df = refresh.leagues_or_default(spark, _read_leagues(spark, args))
    lines_df = landing.landed_lines(spark, args.landing, args.run_date, with_empty=True)
    report_df = ingest.ingest_report(
        ingest.describe_files(lines_df, leagues_df), leagues_df, [args.run_date]
    )
    report_df.orderBy(report_df.status == "loaded", "league_code").show(
        args.rows, truncate=False
    )


@_register_command("blocking-files", "--landing", "--run-date", "--leagues", "--rows")
def _show_blocking_files(spark, args):
    """Print the files whose null-team rows fail a run's validation, highest count first."""
    lines_df = landing.landed_lines(spark, args.landing, args.run_date)
    files_df = ingest.describe_files(
        lines_df, refresh.leagues_or_default(spark, _read_leagues(spark, args))
    )
    report_df = blocking_files(lines_df, files_df)
    report_df.orderBy(report_df.null_team_rows.desc(), "file_id").show(
        args.rows, truncate=False
    )


@_register_command(
    "refresh",
    "--landing",
    "--target",
    "--run-date",
    "--leagues",
    "--environment",
    "--test",
    *_DATABASE,
)
def _refresh(spark, args):
    """Run the daily job for one date: extract, validate, and publish the raw table and the marts."""
    snapshot = refresh.extract_run(
        spark, args.landing, args.target, args.run_date, _read_leagues(spark, args)
    )
    refresh.publish_run(snapshot, args.run_date, args.target, args.environment)
    if args.database:
        relational.publish_snapshot(snapshot, _get_database(spark), args.schema)
    return _test_marts(spark, args) if args.test else 0


@_register_command(
    "refresh-database", "--landing", "--target", "--run-date", "--leagues", "--schema"
)
def _refresh_database(spark, args):
    """Run the daily job for one date, publishing only to the database. The target stores just the snapshot."""
    options = _read_leagues(spark, args), args.schema
    relational.refresh_day(
        _get_database(spark), args.landing, args.target, args.run_date, *options
    )


@_register_command(
    "watch", "--landing", "--target", "--leagues", "--environment", "--every"
)
def _watch(spark, args):
    """Run the daily job whenever a run is marked complete."""
    options = _read_leagues(spark, args), args.environment, args.every
    arrivals.refresh_on_arrival(
        spark, args.landing, args.target, *options
    ).awaitTermination()


@_register_command("build-marts", "--raw", "--target", "--environment")
def _build_marts(spark, args):
    """Rebuild the staging view and the marts from raw matches."""
    marts.build_marts(
        spark, catalog.parquet_relation(spark, args.raw), args.target, args.environment
    )


@_register_command("test-marts", "--target")
def _test_marts(spark, args):
    """Run the data tests on the published marts and exit non-zero if any fail."""
    test_results = marts.check_marts(Warehouse(spark, args.target)).collect()
    for result in test_results:
        print(
            f"{result.model}.{result.column_name} {result.test}: {result.failures} failures"
        )
    return int(not all(result.passed for result in test_results))


@_register_command("load-database", "table", "--target")
def _load_database(spark, args):
    """Copy a published table into the database configured by spark.touchline.databaseUrl."""
    row_count = _get_database(spark).full_refresh(
        Warehouse(spark, args.target).read(args.table), args.table
    )
    print(f"{args.table}: {row_count} rows")


@_register_command(
    "dashboard", "--target", "--snapshot", *_DATABASE, "--league", "--teams", "--rows"
)
def _show_dashboard(spark, args):
    """Print every dashboard panel for the selected leagues and teams."""
    run_date = refresh.published_run(Warehouse(spark, args.target))
    snapshot_path = args.snapshot or refresh.snapshot_path(args.target, run_date)
    source = _get_database(spark) if args.database else args.target
    dashboard = Dashboard.open(spark, source, snapshot_path, args.schema)
    for name, panel_df in dashboard.panels(args.league, *args.teams).items():
        print(name)
        panel_df.show(args.rows, truncate=False)


@_register_command("backfill", "--archive", "--target", "--season", "--rebuild")
def _backfill(spark, args):
    """Backfill the marts for archived seasons, resuming where an earlier attempt stopped."""
    archive.backfill_seasons(
        spark.read.parquet(args.archive), args.target, args.season, args.rebuild
    )


@_register_command("rollover", "--archive", "--raw", "--target", "--closing-date")
def _rollover(spark, args):
    """Write a season's final snapshot to the target's archive, which is imported on first use."""
    archive.import_archive(spark.read.parquet(args.archive), args.target)
    archive.roll_over_season(
        spark.read.parquet(args.raw), args.target, args.closing_date
    )


@_register_command("merge-feed", "--raw", "--feed", "--target")
def _merge_feed(spark, args):
    """Apply a batch of updates to the target's results and standings, which are imported on first use."""
    corrections.import_results(
        spark.read.parquet(args.raw), args.target, with_standings=True
    )
    corrections.merge_updates(spark.read.parquet(args.feed), args.target)


@_register_command("follow", "view", "--feed", "--target", "--every", "--batch-files")
def _stream_view(spark, args):
    """Stream the result feed into a live view."""
    feed_df = runner.read_feed(spark, args.feed, args.batch_files)
    runner.follow(
        LIVE_VIEWS[args.view](), feed_df, args.target, args.every
    ).awaitTermination()


@_register_command(
    "follow-upsets", "--raw", "--feed", "--target", "--every", "--batch-files"
)
def _stream_upsets(spark, args):
    """Stream the result feed into the upsets view, using odds from the raw matches."""
    view = results.Upsets(spark.read.parquet(args.raw))
    feed_df = runner.read_feed(spark, args.feed, args.batch_files)
    runner.follow(view, feed_df, args.target, args.every).awaitTermination()


@_register_command("show", "table", "--target", "--rows")
def _show_table(spark, args):
    """Print a published table."""
    Warehouse(spark, args.target).read(args.table).show(args.rows, truncate=False)


@_register_command("superseded", "--target")
def _list_superseded(spark, args):
    """List the table folders that the latest release no longer references."""
    for folder in Warehouse(spark, args.target).superseded_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football results on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValidationError, TableNotFoundError) as error:
        log.error("%s", error)
        return 1
