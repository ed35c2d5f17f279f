"""Builders for small test input tables. All names, scores and data errors are synthetic."""

import datetime as dt
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

KICK_OFF = dt.datetime(2024, 8, 1, tzinfo=dt.UTC)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Missing columns default to null."""
    fields = (field.split(" ") for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def match(
    home, away, home_goals=None, away_goals=None, date="03/08/24", league="L1", **others
) -> dict:
    """Build a raw match row, deriving the result from the goals."""
    has_score = home_goals is not None and away_goals is not None
    row = {
        "league_code": league,
        "league": league,
        "season": "2425",
        "extracted_at": "2025-04-14T06:00:00",
    }
    row |= {"date_text": date, "hometeam": home, "awayteam": away}
    if has_score:
        result = (
            "D" if home_goals == away_goals else "H" if home_goals > away_goals else "A"
        )
        row |= {"fthg": str(home_goals), "ftag": str(away_goals), "ftr": result}
    return row | others


def update(
    update_id: int, hours: float, *match_args, withdrawn: bool = False, **others
) -> dict:
    """Build a result feed update, published and received `hours` hours after the season starts."""
    timestamp = KICK_OFF + dt.timedelta(hours=hours)
    metadata = {
        "update_id": update_id,
        "published_at": timestamp,
        "received_at": timestamp,
        "withdrawn": withdrawn,
    }
    return metadata | match(*match_args, **others)


def make_download_entry(
    file_id: int, run_date: dt.date, league_code: str, content: str | None
) -> dict:
    """Build a download log entry for season 2425."""
    metadata = {
        "file_id": file_id,
        "run_date": run_date,
        "season": "2425",
        "league_code": league_code,
    }
    return metadata | {"fetched_at": KICK_OFF, "content": content}


def day_text(offset: int) -> str:
    """Return the date `offset` days after the season starts, in the source's dd/MM/yyyy format."""
    return f"{KICK_OFF + dt.timedelta(days=offset):%d/%m/%Y}"


_LEAGUES = [
    ("N1", "North", "Norland", 1),
    ("N2", "Championship", "Norland", 2),
    ("_n3", "North", "Norland", 3),
    ("a b+c%41~*:é/x", 'South, "open"\nleague', "", 1),
    (".S2", "NA", None, 2),
    ("", "", "Ostia", None),
    ("IDLE", "Idle", "Ostia", 1),
]
_TEAMS = [
    "Ash",
    "Birch",
    "Cedar",
    "Elm",
    "Fir",
    "Oak",
    "\N{SOCCER BALL}\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER O}ak",
]
_EDGE_CASE_TEAMS = [
    None,
    "",
    " ",
    "ash",
    "Ash ",
    "Brch",
    "Cedars",
    "Élm",
    "E\u0301lm",
    'Fir, "B"',
    "Yew" * 90,
    "a\0b",
    "a\0c",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/02/25",
    "2024-08-03",
    "3/8/24",
    "03/08/24\n",
    "01/01/68",
    "01/01/69",
    "1/1/70",
    "01/01/2069",
]
_EDGE_CASE_DATES += [
    "1/1/1900",
    "29/02/1900",
    "29/02/00",
    "31/12/2099",
    "1/1/2100",
    "1/1/024",
    "0/1/25",
    "٣/8/24",
    "1/1/19",
]
_EDGE_CASE_GOALS = [
    None,
    "",
    "2.0",
    "2.5",
    "3.5",
    "-0.5",
    "-1",
    " 4 ",
    "1\n",
    "abd",
    "999",
    "999.5",
    "1000",
    "1e1",
    "+1",
    "1.",
    "007",
    "2.51",
]
_EDGE_CASE_RESULTS = [None, "", "h", "D ", "P", "H", "D", "A"]
_ODDS = [1.5, 2.0, 2.0, 3.25, 5.0, 7.5, 9.0]
_EDGE_CASE_ODDS = [None, 0.0, 1.0, -3.0, float("nan"), float("inf"), 1e300]
_EDGE_CASE_COUNTS = [None, -1, 2**31 - 1, -(2**31)]
_SEASONS = ["9899", "9900", "0001", "2324", "2425", "", "x/y=%41 é"]
_EXTRA_HEADERS = [
    "Div",
    "Notes",
    "NOTES",
    "BK1>2.5",
    "a`b",
    "x,y",
    "",
    "",
    "FTR",
    "date",
    "league",
    "run_date",
    "fields",
    "Notes.1",
]
_EXTRA_VALUES = [
    "",
    "NA",
    "N/A",
    "NULL",
    "NaN",
    "na",
    " NA",
    "7",
    "-12",
    "1.50",
    "1" * 19,
    'say "hi", ok',
    "#c",
    "a\\",
    "a\rb",
    '"',
]


class EdgeCaseDataGenerator:
    """Generates random tables with a high rate of nulls, ties, duplicates and boundary values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        """Generate all six input tables and write them to `data_dir`."""
        current_matches = self._with_repeats([self._match() for _ in range(420)])
        return write_tables(
            data_dir,
            leagues=[
                dict(
                    zip(("league_code", "league", "country", "tier"), row, strict=True)
                )
                for row in _LEAGUES
            ],
            raw_matches=current_matches,
            match_archive=self._with_repeats([self._match() for _ in range(600)]),
            result_feed=self._with_repeats(
                [
                    self._update(i, current_matches[:130])
                    for i in self.random.sample(range(999), 450)
                ]
            ),
            dashboard_requests=[self._request(i) for i in range(40)],
            league_files=[self._download(i) for i in range(70)],
        )

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 30
        return self.random.sample(rows, len(rows))

    def _match(self) -> dict:
        choice = self.random.choice
        code, league, *_ = self._mostly(_LEAGUES[0], _LEAGUES[:-1], 0.7)
        teams = (self._mostly(choice(_TEAMS), _EDGE_CASE_TEAMS) for _ in range(2))
        date = self._mostly(
            day_text(choice([0, 170]) + self.random.randrange(24)), _EDGE_CASE_DATES
        )
        row = match(
            *teams,
            choice(range(4)),
            choice(range(3)),
            date,
            league,
            league_code=code,
            season=choice(_SEASONS),
        )
        row |= {
            column: self._mostly(row[column], _EDGE_CASE_GOALS)
            for column in ("fthg", "ftag")
        }
        row |= {
            column: self._mostly(choice(range(2)), _EDGE_CASE_COUNTS)
            for column in ("hthg", "htag")
        }
        row |= {
            column: self._mostly(choice(range(9)), _EDGE_CASE_COUNTS)
            for column in ("hsh", "ash", "hst", "ast")
        }
        row |= {
            f"bk{n}{outcome}": self._mostly(choice(_ODDS), _EDGE_CASE_ODDS)
            for n in "12"
            for outcome in "hda"
        }
        row["ftr"] = self._mostly(row["ftr"], _EDGE_CASE_RESULTS)
        row["notes"] = self._mostly(
            None, ["", "fog \N{GRINNING FACE} ", "long " * 8000], 0.02
        )
        row["extracted_at"] = self._mostly(
            row["extracted_at"], ["2025-05-01T06:00:00", ""]
        )
        return row

    def _update(self, update_id: int, matches: list[dict]) -> dict:
        existing_match = self.random.choice(matches)
        random_match = self._match()
        score_source = self._mostly(existing_match, [random_match, {}], 0.6)
        jitter = dt.timedelta(microseconds=self._mostly(0, [-1, 1], 0.3))
        hours = self._mostly(6 * self.random.randrange(70), [-500_000], 0.02)
        published_at = KICK_OFF + dt.timedelta(hours=hours) + jitter
        delay = dt.timedelta(
            seconds=self.random.choice([-5, 0, 0.25, 3600, 3600.000001, 400_000])
        )
        metadata = {
            "update_id": update_id,
            "published_at": published_at,
            "received_at": published_at + delay,
        }
        raw_score = {
            column: score_source.get(column) for column in ("fthg", "ftag", "ftr")
        }
        return (
            existing_match
            | raw_score
            | metadata
            | {"withdrawn": self.random.random() < 0.15}
        )

    def _request(self, request_id: int) -> dict:
        league_names = [name for _, name, *_ in _LEAGUES] + [None, "Unknown"]
        selection = self._mostly(
            self.random.choices(league_names, k=self.random.randrange(6)),
            [None, [None]],
            0.2,
        )
        team_a, team_b = (
            self._mostly(self.random.choice(_TEAMS[:2]), _EDGE_CASE_TEAMS, 0.25)
            for _ in range(2)
        )
        filters = {"selected_leagues": selection, "team_a": team_a, "team_b": team_b}
        return {"request_id": request_id, "requested_at": KICK_OFF} | filters

    def _download(self, file_id: int) -> dict:
        # Seven runs span a season boundary. All downloads fail in the third, and the last may lack team data.
        run_index = file_id % 7
        fetched_at = KICK_OFF + dt.timedelta(
            days=run_index - 1, microseconds=self.random.choice([0, 1500])
        )
        content = (
            None
            if run_index == 2
            else self._mostly(self._csv(run_index == 6), [None, "", "\ufeff\r\n\n"])
        )
        return {
            "file_id": file_id,
            "run_date": fetched_at.date(),
            "fetched_at": fetched_at,
            "season": self._mostly("2425" if run_index else "2324", _SEASONS),
            "league_code": self._mostly(
                self.random.choice(_LEAGUES[:-1])[0], ["UNLISTED"]
            ),
            "content": content,
        }

    def _csv(self, allow_missing_teams: bool) -> str:
        header_to_column = {
            "Date": "date_text",
            "HomeTeam": "hometeam",
            "AwayTeam": "awayteam",
            "FTHG": "fthg",
            "FTAG": "ftag",
            "FTR": "ftr",
        }
        header = [
            name
            for name in header_to_column
            if self.random.random() > 0.1
            or ("Team" in name and not allow_missing_teams)
        ]
        header += self.random.sample(_EXTRA_HEADERS, self.random.randrange(5))
        self.random.shuffle(header)
        records = [header]
        for _ in range(self.random.randrange(30)):
            home, away = self.random.choices([*_TEAMS[:2], " Ash ", 'Fir, "B"'], k=2)
            row = match(
                home,
                away,
                self.random.randrange(2),
                1,
                self._mostly(day_text(0), ["NA", "1/1/69"]),
            )
            records.append(
                [
                    (
                        row[header_to_column[name]]
                        if name in header_to_column
                        else self.random.choice(_EXTRA_VALUES)
                    )
                    for name in header
                ]
            )
        lines = [",".join(map(self._field, record)) for record in records]
        lines += self._mostly(
            [],
            [['x,"cut off'], ["," * len(header)], [lines[-1]] * (len(lines) > 1)],
            0.25,
        )
        lines += self._mostly(
            [], [["," * (len(header) - 1)], ["short"], [" "]], allow_missing_teams
        )
        lines.insert(self.random.randrange(2), "")
        newline = self.random.choice(["\n", "\r\n"])
        return (
            self._mostly("", ["\ufeff"], 0.3)
            + newline.join(lines)
            + self.random.choice(["", newline])
        )

    def _field(self, text: str) -> str:
        needs_quotes = "," in text or '"' in text or self.random.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
