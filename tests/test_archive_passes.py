"""Tests for how many times club history queries scan the match archive. All matches are synthetic."""

import itertools

from pyspark.sql.functions import udf

from tests.compare import assert_rows
from tests.tables import create_df, match
from touchline.operators import renames
from touchline.operators.staging import finished_matches, team_matches


def test_club_honours_parses_each_archived_match_once(spark):
    clubs = ["Ashford", "Brill", "Corby"]
    rows = [
        match(home, away, int(home < away), 0)
        for home, away in itertools.permutations(clubs, 2)
    ]
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda name: read_count.add(1) or name, "string"
    ).asNondeterministic()
    team_matches_df = team_matches(
        finished_matches(create_df(spark, "match_archive", rows))
    )
    leagues_df = create_df(
        spark,
        "leagues",
        [{"league_code": "L1", "league": "L1", "country": "X", "tier": 1}],
    )
    honours_df = renames.club_honours(
        team_matches_df.withColumn("team", counting_udf("team")), leagues_df
    )
    assert_rows(
        honours_df.select("club", "titles"),
        [("Ashford", 1), ("Brill", 0), ("Corby", 0)],
    )
    assert read_count.value == 2 * len(rows)
