"""Download and feed reports, checked against hand-calculated rows. All files and results are synthetic."""

import datetime as dt

from tests.compare import assert_rows
from tests.tables import KICK_OFF, match, update, write_tables
from touchline.plans.quality.queries import feed_disagreements

HEADER = "Date,HomeTeam,AwayTeam\n"
VALID_CSV = f"{HEADER}17/08/24,Ash,Birch\n"
MONDAY, TUESDAY, WEDNESDAY = (dt.date(2024, 9, day) for day in range(2, 5))


def write_download_log(data_dir, *downloads):
    """Write leagues A to D and the given (run date, league code, content) downloads to a data directory."""
    common_fields = {"season": "2425", "fetched_at": KICK_OFF}
    files = [
        common_fields
        | {
            "file_id": file_id,
            "run_date": run_date,
            "league_code": code,
            "content": content,
        }
        for file_id, (run_date, code, content) in enumerate(downloads)
    ]
    leagues = [{"league_code": code, "league": code} for code in "ABCD"]
    return write_tables(data_dir, league_files=files, leagues=leagues)


def test_only_latest_update_is_compared_with_snapshot(spark, tmp_path):
    snapshot = [
        match("Ash", "Birch", 2, 1, fthg="2.0"),
        match("Ash", "Cedar", 1, 0),
        match("Ash", "Cedar", 1, 1),
        match("Ash", "Elm"),
        match("Ash", "Fir", 0, 0),
    ]
    feed = [
        update(1, 2, "Ash", "Birch", 2, 1),
        update(2, 1, "Ash", "Birch", 0, 1),
        update(3, 1, "Ash", "Cedar", 1, 0),
        update(4, 1, "Ash", "Elm", 3, 0),
        update(5, 1, "Ash", "Fir", withdrawn=True),
        update(6, 1, "Ash", "Oak", 0, 2),
        update(7, 1, "Ash", "Yew", withdrawn=True),
    ]
    mismatches_df = feed_disagreements(
        spark, write_tables(tmp_path, raw_matches=snapshot, result_feed=feed)
    )
    assert_rows(
        mismatches_df.select("update_id", "snapshot_rows", "finding"),
        [(3, 2, "differs"), (4, 1, "unscored"), (5, 1, "withdrawn"), (6, 0, "missing")],
    )
