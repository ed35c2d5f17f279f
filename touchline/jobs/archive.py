"""Batch jobs for the archive of past seasons."""

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from touchline.concurrency import map_concurrently
from touchline.functions.calendar import get_season_code
from touchline.jobs.marts import MART_TABLES
from touchline.operators import audits, sketches
from touchline.operators.marts import build_marts
from touchline.operators.skew import lookup_join
from touchline.operators.staging import stage_matches, team_matches
from touchline.sources.keyed import KeyedTable
from touchline.sources.scratch import checkpointed
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "match_archive"
CLEAN_TABLE = "clean_matches"
QUARANTINE_TABLE = "unidentified_matches"
SKETCH_TABLE = "season_sketches"

SEASON_LEAGUE_KEY = ("season", "league")

# Larger batches scan an unpartitioned archive less often; smaller ones lose less work when interrupted.
SEASONS_PER_BATCH = 16


def backfill_seasons(
    archive_df: DataFrame,
    target_path: str,
    seasons: Iterable[str] | None = None,
    rebuild: bool = False,
    seasons_per_step: int = SEASONS_PER_BATCH,
) -> Warehouse:
    """Backfill the three marts, partitioned by season, for the given seasons (all by default).

    Seasons are committed in batches. Published seasons are skipped unless ``rebuild`` is set, so a rerun
    resumes from the last commit.
    """
    warehouse = Warehouse(archive_df.sparkSession, target_path)
    if seasons is None:
        # Safe to collect: there is only one season code per year.
        seasons = [
            row.season for row in archive_df.select("season").distinct().collect()
        ]
    pending = sorted(
        set(seasons) - (set() if rebuild else warehouse.partitions(MART_TABLES[0]))
    )
    for start in range(0, len(pending), seasons_per_step):
        _publish_seasons(
            warehouse, archive_df, pending[start : start + seasons_per_step]
        )
    if MART_TABLES[0] not in warehouse:
        _publish_seasons(warehouse, archive_df, [])
    return warehouse


def _publish_seasons(
    warehouse: Warehouse, archive_df: DataFrame, seasons: list[str]
) -> None:
    marts = build_marts(
        team_matches(stage_matches(archive_df.filter(col("season").isin(seasons)))),
        SEASON_LEAGUE_KEY,
    )
    tables = zip(
        MART_TABLES, (mart.hint("rebalance", "season") for mart in marts), strict=True
    )
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace_partitions(*table, "season", seasons),
        tables,
    )
    warehouse.commit()
    log.info("published the marts of seasons %s", seasons)


def import_archive(archive_df: DataFrame, target_path: str) -> Warehouse:
    """Publish the archive, partitioned by season, unless the target table already exists."""
    warehouse = Warehouse(archive_df.sparkSession, target_path)
    if ARCHIVE_TABLE not in warehouse:
        warehouse.replace_partitions(
            ARCHIVE_TABLE, archive_df.hint("rebalance", "season"), "season"
        )
        warehouse.commit()
    return warehouse


def roll_over_season(
    snapshot_df: DataFrame, target_path: str, closing_date: dt.date
) -> DataFrame:
    """Archive a season's final snapshot, replacing that season's existing rows for the snapshot's leagues.

    Only that season's partition is rewritten. Returns ``inserted_rows`` and ``deleted_rows`` by league.
    """
    warehouse = Warehouse(snapshot_df.sparkSession, target_path)
    season = get_season_code(closing_date)
    existing_df = warehouse.read(ARCHIVE_TABLE).filter(col("season") == season)
    incoming_df = snapshot_df.withColumn("season", lit(season))
    join_keys = ["season", "league_code"]
    inserted_counts_df = checkpointed(
        incoming_df.groupBy(*join_keys).agg(count("*").alias("inserted_rows"))
    )
    existing_counts_df = existing_df.groupBy(*join_keys).agg(
        count("*").alias("deleted_rows")
    )
    retained_df = lookup_join(existing_df, inserted_counts_df, join_keys, "left_anti")
    warehouse.replace_partitions(
        ARCHIVE_TABLE,
        retained_df.unionByName(incoming_df, allowMissingColumns=True),
        "season",
    )
    warehouse.commit()
    return inserted_counts_df.join(existing_counts_df, join_keys, "left").fillna(0)


def clean_archive(archive_df: DataFrame, target_path: str) -> Warehouse:
    """Publish deduplicated matches and quarantine unidentifiable rows with a rejection reason."""
    tables = {
        CLEAN_TABLE: audits.dedupe_matches(archive_df),
        QUARANTINE_TABLE: audits.unidentifiable_rows(archive_df),
    }
    return Warehouse(archive_df.sparkSession, target_path).publish(tables)


def publish_season_sketches(archive_df: DataFrame, target_path: str) -> Warehouse:
    """Upsert distinct-count sketches for the seasons in ``archive_df``, leaving other seasons unchanged."""
    warehouse = Warehouse(archive_df.sparkSession, target_path)
    sketches_df = checkpointed(sketches.season_sketches(archive_df))
    KeyedTable(SKETCH_TABLE, ["season"]).replace(
        warehouse, sketches_df, sketches_df.select("season")
    )
    warehouse.commit()
    return warehouse
