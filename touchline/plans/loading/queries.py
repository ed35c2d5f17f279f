"""Queries for the download log and its ingestion jobs."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.concurrency import map_concurrently
from touchline.operators import drift
from touchline.operators.marts import Marts, build_marts, join_marts
from touchline.operators.skew import lookup_join
from touchline.operators.staging import stage_matches, team_matches
from touchline.sources.scratch import checkpointed, scratch_folder
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse
from touchline.streaming import arrivals


def _with_run_date(run_date: dt.date | None, df: DataFrame) -> DataFrame:
    return df.select(lit(run_date).cast("date").alias("run_date"), "*")
