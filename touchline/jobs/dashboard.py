"""Load one user's dashboard data from the marts or the raw snapshot, depending on which is readable."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from touchline.jobs import relational
from touchline.jobs.marts import read_marts
from touchline.operators import ingest, page_views, reports
from touchline.operators.marts import Marts
from touchline.operators.staging import enrich_matches, team_matches
from touchline.sources.database import Database
from touchline.sources.folder import Folder
from touchline.sources.snapshots import has_raw_snapshot, read_raw_snapshot
from touchline.sources.tables import literal_table
from touchline.sources.warehouse import TableNotFoundError, Warehouse

log = logging.getLogger(__name__)

_READ_ERRORS = (TableNotFoundError, PySparkException, Py4JJavaError)

_DEFAULT_VIEW_SCHEMA = (
    "list_source string, kpi_source string, leagues string, team_a string, team_b string, "
    "total_matches bigint, avg_goals double"
)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard data from published marts and enriched snapshot matches, each ``None`` if missing or empty.

    Filter options come from the marts and KPIs from the matches, each falling back to the other source.
    """

    spark: SparkSession
    marts: Marts | None
    matches: DataFrame | None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        marts_source: str | Database,
        snapshot_path: str,
        schema: str | None = None,
    ) -> "Dashboard":
        """Load the marts from a warehouse or database ``schema``, and the snapshot from CSV or Parquet."""
        return cls(
            spark,
            _try_read_marts(spark, marts_source, schema),
            _try_read_matches(spark, snapshot_path),
        )

    def selection_lists(self) -> DataFrame | None:
        """Return the league and team options for the sidebar filters."""
        teams_df = self._listed()
        return None if teams_df is None else reports.selection_lists(teams_df)

    def overview(self, leagues: reports.Selection = None) -> DataFrame | None:
        """Return the KPIs for the selected leagues."""
        request_df = page_views.create_request_table(self.spark, leagues)
        if self.matches is not None:
            return page_views.kpis_from_matches(
                request_df, reports.filter_leagues(self.matches, leagues)
            )
        if self.marts is not None:
            return page_views.kpis_from_marts(
                request_df, reports.filter_leagues(self.marts.top_scorers, leagues)
            )
        return None

    def default_view(self) -> DataFrame:
        """Return one row with the default selection, its KPIs and sources, or no rows if there is no data."""
        teams_df = self._listed()
        if teams_df is None:
            return literal_table(self.spark, [], _DEFAULT_VIEW_SCHEMA)
        leagues, teams = reports.default_selection(teams_df)
        team_a, team_b = [*teams, None, None][:2]
        labels = {
            "list_source": "raw" if self.marts is None else "marts",
            "kpi_source": "marts" if self.matches is None else "raw",
            "leagues": "|".join(leagues),
            "team_a": team_a,
            "team_b": team_b,
        }
        label_cols = (
            lit(value).cast("string").alias(name) for name, value in labels.items()
        )
        return self.overview(leagues).select(*label_cols, "total_matches", "avg_goals")

    def panels(
        self,
        leagues: reports.Selection = None,
        team_a: str | None = None,
        team_b: str | None = None,
    ) -> dict[str, DataFrame]:
        """Build the panels for a selection from the available sources, keyed by name in display order."""
        request_df = page_views.create_request_table(
            self.spark, leagues, team_a, team_b
        )
        panels = {"overview": self.overview(leagues)}
        if self.marts is not None:
            standings_df, scorers_df, form_df = (
                reports.filter_leagues(mart, leagues) for mart in self.marts
            )
            preview_df = page_views.standings_preview(request_df, standings_df)
            bands_df = reports.points_bands(standings_df, leagues)
            panels |= {
                "standings_preview": preview_df.orderBy("position", "rank"),
                "table_zones": reports.table_zones(standings_df, leagues),
                "points_bands": bands_df.orderBy("league", desc("points"), "team"),
                "top_scoring_teams": reports.top_scoring_teams(scorers_df, leagues),
                "venue_goal_split": reports.venue_goal_split(
                    scorers_df, leagues
                ).orderBy("league"),
                "standings": reports.sort_mart(standings_df),
                "team_form": reports.sort_mart(form_df, "form_rank"),
            }
        if self.matches is not None:
            matches_df = reports.filter_leagues(self.matches, leagues)
            panels |= {
                "goals_by_week": page_views.goals_trend(
                    request_df, matches_df, "week"
                ).orderBy("week"),
                "goals_by_month": page_views.goals_trend(
                    request_df, matches_df, "month"
                ).orderBy("month"),
                "home_and_away": reports.home_away_by_league(matches_df).orderBy(
                    "league"
                ),
                "team_comparison": page_views.team_comparison(
                    request_df, team_matches(matches_df)
                ).orderBy("side"),
                "recent_matches": page_views.recent_matches(
                    request_df, matches_df
                ).orderBy("position"),
            }
        return {
            name: panel.drop("request_id")
            for name, panel in panels.items()
            if panel is not None
        }

    def _listed(self) -> DataFrame | None:
        if self.marts is not None:
            return self.marts.league_standings
        return None if self.matches is None else team_matches(self.matches)


def _try_read_marts(
    spark: SparkSession, source: str | Database, schema: str | None
) -> Marts | None:
    try:
        if isinstance(source, Database):
            marts = relational.read_marts(source, schema)
        else:
            marts = read_marts(Warehouse(spark, source))
        standings_rows, *_ = [mart.take(1) for mart in marts]
    except _READ_ERRORS as error:
        log.warning("the marts cannot be read: %s", error)
        return None
    return marts if standings_rows else None


def _try_read_matches(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    if not Folder(spark, snapshot_path).exists():
        return None
    try:
        if has_raw_snapshot(spark, snapshot_path):
            raw_df = ingest.as_raw_matches(
                ingest.lowercase_columns(read_raw_snapshot(spark, snapshot_path))
            )
        else:
            raw_df = spark.read.parquet(snapshot_path)
        return None if raw_df.isEmpty() else enrich_matches(raw_df)
    except _READ_ERRORS as error:
        log.warning("the snapshot cannot be read: %s", error)
        return None
