"""Apply result feed batches to published tables incrementally, without reloading the season."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from touchline.concurrency import map_concurrently
from touchline.functions.calendar import format_utc_iso
from touchline.operators import feed
from touchline.operators.feed import MATCH_KEY, UPDATE_ORDER
from touchline.operators.marts import rank_standings, standings_totals
from touchline.operators.skew import lookup_join
from touchline.operators.staging import stage_matches, team_matches
from touchline.sources.keyed import KeyedTable
from touchline.sources.scratch import checkpointed
from touchline.sources.warehouse import Warehouse

RESULTS_TABLE = "results"
STANDINGS_TABLE = "standings"
QUARANTINE_TABLE = "unmatched_updates"
VERSIONS_TABLE = "result_versions"

# The latest update applied per match. Withdrawals are kept as tombstones so older updates cannot undo them.
APPLIED_TABLE = "applied_updates"

_RESULTS, _APPLIED = map(KeyedTable.of_matches, (RESULTS_TABLE, APPLIED_TABLE))
_STANDINGS = KeyedTable(STANDINGS_TABLE, ["league"])
_QUARANTINE = KeyedTable(QUARANTINE_TABLE, ["update_id"])


def import_results(
    raw_df: DataFrame, target_path: str, with_standings: bool = False
) -> Warehouse:
    """Load the initial results that the feed will correct, unless the target table already exists.

    If ``with_standings`` is set, also publish league standings, which each merge then keeps up to date.
    """
    warehouse = Warehouse(raw_df.sparkSession, target_path)
    if RESULTS_TABLE in warehouse:
        return warehouse
    writes = [(_RESULTS.load, raw_df.withColumn("update_id", lit(None).cast("long")))]
    if with_standings:
        writes.append((_STANDINGS.create, _build_standings(raw_df, rebuilt=False)))
    map_concurrently(
        warehouse.spark, lambda write: write[0](warehouse, write[1]), writes
    )
    warehouse.commit()
    return warehouse


def merge_updates(updates_df: DataFrame, target_path: str) -> Warehouse:
    """Upsert a batch of updates and rebuild the standings of the affected leagues in a single commit.

    The merge is idempotent and tolerates out-of-order batches and redeliveries. Only the buckets of
    changed matches and leagues are written. Each update replaces the full match record, so columns missing
    from the feed become null.
    """
    warehouse = Warehouse(updates_df.sparkSession, target_path)
    changes_df = checkpointed(
        _filter_unapplied_updates(warehouse, feed.latest_updates(updates_df))
    )
    upserts_df = changes_df.filter("NOT withdrawn").withColumn(
        "extracted_at", format_utc_iso("received_at")
    )
    unmatched_df = updates_df.filter(~feed.has_match_key()).distinct()
    writes = [
        (
            _RESULTS,
            upserts_df,
            changes_df.select(*MATCH_KEY),
            changes_df.filter("withdrawn").select(*MATCH_KEY),
        ),
        (
            _APPLIED,
            changes_df.select(*MATCH_KEY, *UPDATE_ORDER),
            changes_df.select(*MATCH_KEY),
        ),
        (_QUARANTINE, unmatched_df, unmatched_df.select("update_id")),
    ]
    map_concurrently(
        warehouse.spark, lambda write: write[0].replace(warehouse, *write[1:]), writes
    )
    if STANDINGS_TABLE in warehouse:
        _rebuild_league_standings(
            warehouse, checkpointed(changes_df.select("league").distinct())
        )
    warehouse.commit()
    return warehouse


def publish_versions(updates_df: DataFrame, target_path: str) -> Warehouse:
    """Publish the version history of every result in the feed."""
    return Warehouse(updates_df.sparkSession, target_path).publish(
        {VERSIONS_TABLE: feed.result_versions(updates_df)}
    )


def _filter_unapplied_updates(warehouse: Warehouse, latest_df: DataFrame) -> DataFrame:
    if APPLIED_TABLE not in warehouse:
        return latest_df
    latest_df = checkpointed(latest_df)
    order_key = struct(*UPDATE_ORDER)
    applied_df = _APPLIED.near(warehouse, latest_df).select(
        *MATCH_KEY, order_key.alias("applied")
    )
    is_newer = col("applied").isNull() | (order_key > col("applied"))
    return (
        latest_df.join(applied_df, MATCH_KEY, "left").filter(is_newer).drop("applied")
    )


def _build_standings(results_df: DataFrame, rebuilt: bool) -> DataFrame:
    totals_df = standings_totals(team_matches(stage_matches(results_df)))
    return rank_standings(totals_df).withColumn("rebuilt", lit(rebuilt))


def _rebuild_league_standings(warehouse: Warehouse, leagues_df: DataFrame) -> None:
    results_df = lookup_join(
        warehouse.read(RESULTS_TABLE), leagues_df, ["league"], "left_semi"
    )
    _STANDINGS.replace(
        warehouse, _build_standings(results_df, rebuilt=True), leagues_df
    )
