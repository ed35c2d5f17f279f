"""Live views of current match results.

Spark's state store keeps the latest update for each match, and each micro-batch emits only the affected
matches. The views then read and rewrite only the buckets for those matches' teams, weeks or leagues.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    try_divide,
    when,
)

from touchline.functions.arithmetic import sum_or_zero, sums
from touchline.operators import betting, marts
from touchline.operators.feed import MATCH_KEY, RAW_SCORE_COLUMNS, latest_updates
from touchline.operators.skew import join_on
from touchline.operators.staging import (
    TEAM,
    enrich_matches,
    stage_matches,
    team_matches,
)
from touchline.sources.keyed import KeyedTable
from touchline.sources.scratch import checkpointed
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import LiveView

RESULTS_TABLE = KeyedTable.of_matches("standing_results")


class ResultView(LiveView):
    """Base class for views derived from each match's latest update."""

    def changes(self, feed: DataFrame) -> DataFrame:
        return latest_updates(feed)


def upsert_results(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert results and delete withdrawn ones. Return new rows with ``sign`` 1 and previous rows with -1."""
    match_keys = changes.select(*MATCH_KEY)
    active_results = changes.filter("NOT withdrawn").select(
        *MATCH_KEY, *RAW_SCORE_COLUMNS
    )
    previous_results = RESULTS_TABLE.lookup(warehouse, match_keys, active_results)
    RESULTS_TABLE.replace(warehouse, active_results, match_keys)
    return active_results.withColumn("sign", lit(1)).union(
        previous_results.withColumn("sign", lit(-1))
    )


def _signed_sum(value: Column | int, alias: str) -> Column:
    return sum_or_zero(col("sign") * value).alias(alias)


def _signed_count(column: str, alias: str) -> Column:
    return _signed_sum(col(column).isNotNull().cast("int"), alias)


def _apply_deltas(
    warehouse: Warehouse,
    table: KeyedTable,
    keys: DataFrame,
    deltas: DataFrame,
    group_cols: list[str],
) -> DataFrame:
    """Return the stored aggregates for ``keys`` plus ``deltas``, summed by ``group_cols``."""
    agg_exprs = sums(*(column for column in deltas.columns if column not in group_cols))
    return (
        table.lookup(warehouse, keys, deltas)
        .union(deltas)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


class Standings(ResultView):
    """League standings. A correction retracts the old result, adds the new one and re-ranks the league."""

    TABLE = KeyedTable("standings", ["league"])

    # A goal total is null until a match contributes to it, so the table also counts contributing matches.
    CONTRIBUTIONS = {
        total: f"{total}_matches"
        for total in ("goals_for", "goals_against", "goal_difference")
    }

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        team_results = team_matches(stage_matches(upsert_results(warehouse, changes)))
        deltas = team_results.groupBy(*TEAM).agg(
            _signed_sum(1, "matches_played"),
            *(
                _signed_sum(col(source), total)
                for total, source in marts.STANDINGS_SUMS.items()
            ),
            *(
                _signed_count(marts.STANDINGS_SUMS[total], count)
                for total, count in self.CONTRIBUTIONS.items()
            ),
        )
        leagues = changes.select("league").distinct()
        totals = _apply_deltas(warehouse, self.TABLE, leagues, deltas, TEAM).filter(
            "matches_played > 0"
        )
        goal_exprs = {
            total: when(col(count) > 0, col(total))
            for total, count in self.CONTRIBUTIONS.items()
        }
        self.TABLE.replace(
            warehouse, marts.rank_standings(totals.withColumns(goal_exprs)), leagues
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse).drop(*self.CONTRIBUTIONS.values())


class GoalsTrend(ResultView):
    """Goal totals and averages by league and match week, including past weeks."""

    TABLE = KeyedTable(
        "goals_trend", ["league"], day="try_cast(left(week, 10) AS DATE)"
    )

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        key = ["league", "week"]
        deltas = checkpointed(
            enrich_matches(upsert_results(warehouse, changes))
            .groupBy(*key)
            .agg(
                _signed_sum(1, "fixtures"),
                _signed_sum(col("total_goals"), "total_goals"),
                _signed_count("total_goals", "matches"),
            )
        )
        totals = _apply_deltas(
            warehouse, self.TABLE, deltas.select(*key), deltas, key
        ).filter("fixtures > 0")
        trend = totals.withColumn("avg_goals", try_divide("total_goals", "matches"))
        self.TABLE.replace(warehouse, trend, deltas.select(*key))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse).select(
            "league", "week", "avg_goals", "total_goals", "matches"
        )


class TeamForm(ResultView):
    """Each team's last five results.

    Corrections do not change match order, so a team's stored last five and its changed matches are enough
    to recompute its form. Only a withdrawal requires reading the team's full history.
    """

    TABLE = KeyedTable("team_form", TEAM)
    LATEST = KeyedTable("latest_matches", TEAM)
    HISTORY = KeyedTable.of_matches("team_history", hashed=TEAM)

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        team_changes = changes.withColumn(
            "team", explode(array_distinct(array("hometeam", "awayteam")))
        )
        teams = team_changes.select(*TEAM).distinct()
        candidates = self._sides(changes.filter("NOT withdrawn"))
        self.HISTORY.replace(
            warehouse, candidates, team_changes.select(*MATCH_KEY, "team")
        )
        if self.LATEST.name in warehouse:
            existing = self.LATEST.lookup(warehouse, teams, candidates)
            candidates = candidates.unionByName(
                join_on(existing, changes, MATCH_KEY, "left_anti")
            )
            teams_with_withdrawals = (
                team_changes.filter("withdrawn").select(*TEAM).distinct()
            )
            if not teams_with_withdrawals.isEmpty():
                history = self.HISTORY.lookup(
                    warehouse, teams_with_withdrawals, candidates, any_day=True
                )
                candidates = candidates.unionByName(history).distinct()
        latest_matches = checkpointed(marts.last_n_matches(candidates))
        self.LATEST.replace(warehouse, latest_matches, teams)
        self.TABLE.replace(warehouse, marts.complete_form(latest_matches), teams)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse)

    @staticmethod
    def _sides(results: DataFrame) -> DataFrame:
        form_cols = [
            "team",
            "match_id",
            "match_date",
            "venue",
            "form_result",
            *marts.FORM_SUMS,
        ]
        return team_matches(stage_matches(results)).select(*MATCH_KEY, *form_cols)


class Upsets(ResultView):
    """Wins by outsiders, based on odds from a snapshot of raw matches that is read once at startup."""

    TABLE = KeyedTable.of_matches("upsets")
    OUTSIDERS = KeyedTable.of_matches("outsiders")

    def __init__(self, raw: DataFrame, threshold: float = betting.UPSET_ODDS):
        self.outsiders = betting.find_upset_candidates(raw, threshold)
        self.odds_version = uuid.uuid4().hex

    def apply(self, warehouse: Warehouse, changes: DataFrame) -> None:
        if warehouse.labels.get("odds_version") != self.odds_version:
            self.OUTSIDERS.create(warehouse, self.outsiders)
            warehouse.labels["odds_version"] = self.odds_version
        active_results = changes.filter("NOT withdrawn")
        upsets = betting.upsets(
            active_results, self.OUTSIDERS.near(warehouse, active_results)
        )
        self.TABLE.replace(warehouse, upsets, changes.select(*MATCH_KEY))

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.TABLE.read(warehouse).drop("hometeam", "awayteam")
