"""Live views that monitor the feed: staged updates, activity sessions, latency and overdue results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    unix_micros,
    when,
)

from touchline.functions.arithmetic import sums
from touchline.functions.calendar import MICROS_PER_HOUR, MICROS_PER_SECOND, to_utc_date
from touchline.operators.feed import MATCH_KEY, has_match_key, with_status
from touchline.operators.skew import salted_join
from touchline.sources.keyed import KeyedTable
from touchline.sources.scratch import checkpointed
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import LiveView, dedupe_updates


def _day_sql(timestamp_col: str) -> str:
    """Return a SQL expression for a timestamp's UTC date, independent of the session time zone."""
    return f"date_from_unix_date(CAST(unix_seconds({timestamp_col}) DIV 86400 AS INT))"


class StagedUpdates(LiveView):
    """Deduplicated updates: valid rows are typed and staged, invalid rows quarantined with their raw values."""

    TABLE = "staged_updates"
    QUARANTINE_TABLE = "quarantined_updates"
    COLUMNS = (
        "update_id",
        "published_at",
        "withdrawn",
        "match_id",
        "league",
        "match_date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
        "status",
    )

    def changes(self, feed: DataFrame) -> DataFrame:
        return with_status(dedupe_updates(feed))

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        warehouse.append(
            self.TABLE, changes.filter("status = 'ok'").select(*self.COLUMNS)
        )
        warehouse.append(self.QUARANTINE_TABLE, changes.filter("status != 'ok'"))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.TABLE).union(
            warehouse.read(self.QUARANTINE_TABLE).select(*self.COLUMNS)
        )


class FeedLateness(LiveView):
    """Update counts, redelivery counts and delays by league and UTC publication date."""

    TABLE = KeyedTable("feed_lateness", ["league"], day="published_day")

    def __init__(self, late_after_seconds: int = 3600):
        self.late_after = late_after_seconds * MICROS_PER_SECOND

    def changes(self, feed: DataFrame) -> DataFrame:
        delay_micros = greatest(
            unix_micros("received_at") - unix_micros("published_at"), lit(0)
        )
        deliveries = feed.select(
            "update_id",
            "league",
            to_utc_date("published_at").alias("published_day"),
            delay_micros.alias("delay"),
        )
        # Every delivery appears once with a null delay; first deliveries appear again with their delay.
        delay = col("delay")
        combined = dedupe_updates(deliveries).unionByName(
            deliveries.drop("delay"), allowMissingColumns=True
        )
        return combined.groupBy("league", "published_day").agg(
            count(delay).alias("updates"),
            (count("*") - 2 * count(delay)).alias("redeliveries"),
            count_if(delay > self.late_after).alias("late_updates"),
            (avg(delay) / MICROS_PER_SECOND).alias("avg_delay_seconds"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        self.TABLE.replace(
            warehouse, changes, changes.select("league", "published_day")
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse)


class MatchdaySessions(LiveView):
    """Each league's updates, grouped by publication time into sessions separated by inactivity gaps.

    Spark's session windows only emit a session once the watermark has closed it, after which a late update
    can no longer merge two sessions. New updates are therefore merged with the published sessions instead.
    """

    TABLE = KeyedTable("matchday_sessions", ["league"], day=_day_sql("session_start"))

    def __init__(self, gap_hours: int = 6):
        self.gap = gap_hours * MICROS_PER_HOUR

    def changes(self, feed: DataFrame) -> DataFrame:
        return dedupe_updates(
            feed.select("update_id", "league", "published_at", "withdrawn")
        )

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        # Updates in one gap-sized slot always share a session, so pre-aggregate to a few rows per league and day.
        event_time = unix_micros("published_at")
        incoming = (
            changes.groupBy(
                "league", (event_time - pmod(event_time, self.gap)).alias("slot")
            )
            .agg(
                F.min("published_at").alias("session_start"),
                F.max("published_at").alias("session_end"),
                count("*").alias("updates"),
                count_if("withdrawn").alias("withdrawals"),
            )
            .drop("slot")
        )
        existing = self.TABLE.lookup(
            warehouse, changes.select("league").distinct(), incoming, any_day=True
        )
        league_window = Window.partitionBy("league").orderBy("session_start")
        preceding_window = league_window.rowsBetween(Window.unboundedPreceding, -1)
        max_previous_end = F.max(unix_micros("session_end")).over(preceding_window)
        affected = checkpointed(
            existing.withColumn("is_fresh", lit(False))
            .union(incoming.withColumn("is_fresh", lit(True)))
            .withColumn(
                "after_gap", unix_micros("session_start") - max_previous_end > self.gap
            )
            .withColumn("session", count_if("after_gap").over(league_window))
            .withColumn(
                "changed",
                bool_or("is_fresh").over(Window.partitionBy("league", "session")),
            )
            .filter("changed")
        )
        sessions = affected.groupBy("league", "session").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("updates", "withdrawals"),
        )
        self.TABLE.replace(
            warehouse,
            sessions.drop("session"),
            affected.select("league", "session_start"),
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse)


class OverdueResults(LiveView):
    """Listed fixtures with no resolution (a result or withdrawal) published by their deadline.

    Event time is bucketed into slots the length of the timeout. A listing is resolved if and only if the last
    resolution in its slot is not before it, or the first in the next slot is not after its deadline.
    This turns a range join into a single-row lookup. The clock is the latest publication time seen so far.
    """

    TABLE = KeyedTable.of_matches("unanswered_listings")
    ANSWERS_TABLE = "answer_slots"

    def __init__(self, wait_hours: int = 120):
        self.wait = wait_hours * MICROS_PER_HOUR

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        event_time = unix_micros("published_at")
        max_event_time = changes.agg(
            greatest(F.max(event_time), lit(warehouse.labels.get("clock")))
        ).first()[0]
        is_overdue = event_time + self.wait < lit(max_event_time)
        updates = changes.filter(has_match_key()).withColumn(
            "slot", event_time - pmod(event_time, self.wait)
        )
        is_resolution = col("withdrawn") | col("ftr").isNotNull()
        resolutions = updates.filter(is_resolution).groupBy(*MATCH_KEY, "slot")
        warehouse.append(
            self.ANSWERS_TABLE,
            resolutions.agg(
                F.min(event_time).alias("first"), F.max(event_time).alias("last")
            ),
        )

        listings = updates.filter(~is_resolution).select(
            "update_id", *MATCH_KEY, "published_at", "slot"
        )
        if self.TABLE.name in warehouse:
            resolved_keys = updates.filter(is_resolution).select(*MATCH_KEY).distinct()
            expired = (
                self.TABLE.read(warehouse)
                .filter(is_overdue & ~col("overdue"))
                .select(*listings.columns)
            )
            listings = listings.union(
                self.TABLE.lookup(warehouse, resolved_keys, listings)
            ).union(expired)
        listings = checkpointed(listings.distinct())
        is_on_time = (col("last_in_slot") >= event_time) | (
            col("first_in_next") <= event_time + self.wait
        )
        slot_lookup = self._answers_around(warehouse, listings)
        joined = salted_join(
            listings, slot_lookup, [*MATCH_KEY, "slot"], "left"
        ).withColumn("overdue", is_overdue)
        unresolved = joined.filter(~is_on_time.eqNullSafe(True)).select(
            *listings.columns, "overdue"
        )
        self.TABLE.replace(
            warehouse, unresolved, listings.select("update_id", *MATCH_KEY)
        )
        warehouse.labels["clock"] = max_event_time

    def read(self, warehouse: Warehouse) -> DataFrame:
        overdue = self.TABLE.read(warehouse).filter("overdue")
        return overdue.select(
            "update_id", *MATCH_KEY, col("published_at").alias("listed_at")
        )

    def _answers_around(self, warehouse: Warehouse, listings: DataFrame) -> DataFrame:
        """Return ``last_in_slot`` and ``first_in_next`` by match and slot, over the listings' time range."""
        min_slot, max_slot = listings.agg(
            F.min("slot"), F.max("slot") + self.wait
        ).first()
        resolutions = warehouse.read(self.ANSWERS_TABLE).filter(
            col("slot").between(min_slot, max_slot)
        )
        is_own_slot = col("is_own")
        listing_slot = when(is_own_slot, col("slot")).otherwise(col("slot") - self.wait)
        return (
            resolutions.withColumn("is_own", explode(lit([True, False])))
            .groupBy(*MATCH_KEY, listing_slot.alias("slot"))
            .agg(
                F.max(when(is_own_slot, col("last"))).alias("last_in_slot"),
                F.min(when(~is_own_slot, col("first"))).alias("first_in_next"),
            )
        )
