"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.session import tune_partition_sizes
from touchline.sources.folder import Folder
from touchline.sources.task_sizes import plan_repartition

_MATCH_FIELDS = (
    "date_text string, kickoff string, hometeam string, awayteam string, "
    "fthg string, ftag string, ftr string, hthg int, htag int, hsh int, ash int, hst int, ast int, "
    "bk1h double, bk1d double, bk1a double, bk2h double, bk2d double, bk2a double, "
    "notes string, extracted_at string"
)

SCHEMAS = {
    "leagues": "league_code string, league string, country string, tier int",
    "league_files": (
        "file_id bigint, run_date date, season string, league_code string, "
        "fetched_at timestamp, content string"
    ),
    "raw_matches": f"league_code string, league string, {_MATCH_FIELDS}",
    "match_archive": f"league_code string, league string, season string, {_MATCH_FIELDS}",
    "result_feed": (
        "update_id bigint, published_at timestamp, received_at timestamp, withdrawn boolean, "
        "league_code string, league string, date_text string, hometeam string, awayteam string, "
        "fthg string, ftag string, ftr string"
    ),
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, selected_leagues array<string>, "
        "team_a string, team_b string"
    ),
}

# Leagues to load when no league table is provided, keyed by file code.
DEFAULT_LEAGUES = {
    "E0": "Premier League",
    "E1": "Championship",
    "D1": "Bundesliga",
    "SP1": "La Liga",
    "I1": "Serie A",
    "F1": "Ligue 1",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table into partitions of bounded size. The explicit schema avoids an inference job."""
    path = table_path(data_dir, name)
    tune_partition_sizes(spark, table_bytes := Folder(spark, path).size())
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if plan := plan_repartition(df, table_bytes):
        return (
            df.withColumn("_run", expr(plan.run))
            .repartition(plan.tasks, "_run")
            .drop("_run")
        )
    return df


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no task to read it."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_league_table(
    spark: SparkSession, names: Mapping[str, str] = DEFAULT_LEAGUES
) -> DataFrame:
    """Create a lookup table of ``league_code`` and ``league`` from a mapping of codes to display names."""
    return literal_table(
        spark, list(names.items()), "league_code string, league string"
    )
