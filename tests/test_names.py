"""Fuzzy matching of misspelled team names and detection of club renames."""

import itertools
import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows, run_duckdb, collect_rows
from tests.tables import create_df, match, write_tables
from touchline.operators import renames
from touchline.plans import inputs
from touchline.plans.analysis.queries import club_honours, mended_standings
from touchline.plans.directory import expand_sql_steps
from touchline.plans.quality.queries import club_renames, team_name_variants


def edit_distance(a, b):
    for _ in ("start", "end"):
        # Stripping a common prefix and reversing both strings preserves the edit distance.
        prefix_length = len(os.path.commonprefix([a, b]))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_name_variants(data_dir):
    names_sql = "SELECT league, unnest([hometeam, awayteam]) AS name FROM raw_matches"
    counts_sql = f"SELECT league, name, count(*) FROM ({names_sql})"
    names_by_league = defaultdict(list)
    for league, name, count in collect_rows(
        run_duckdb(data_dir, f"{counts_sql} WHERE name IS NOT NULL GROUP BY ALL")
    ):
        names_by_league[league].append(
            (name, count, unicodedata.normalize("NFKC", name).lower().strip(" "))
        )
    for league, names in names_by_league.items():
        for name, count, key in names:
            candidates = [
                (edit_distance(key, other_key), -n, other)
                for other, n, other_key in names
                if n >= 3 * count
            ]
            distance, negated_count, canonical_name = min(
                candidates, default=(2, 0, None)
            )
            if distance <= 1:
                yield league, name, count, canonical_name, -negated_count, distance


@pytest.mark.parametrize("query", [team_name_variants])
def test_variants_match_brute_force(result, data_dir):
    assert_rows(result, brute_force_name_variants(data_dir))


def test_variants_match_brute_force_for_short_names(spark, tmp_path):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("aB\N{GRINNING FACE}", repeat=length)
    ]
    rows = [
        match(word, None)
        for i, word in enumerate([*words, "b", " ａ"])
        for _ in range([1, 2, 3, 9, 1][i % 5])
    ]
    data_dir = write_tables(tmp_path, raw_matches=rows)
    assert_rows(
        team_name_variants(spark, data_dir), brute_force_name_variants(data_dir)
    )


@pytest.mark.parametrize("before, after", [(498, 0), (0, 498), (5_000, 5_000)])
def test_variants_match_brute_force_for_long_names(
    splitting_spark, tmp_path, before, after
):
    names = [
        "x" * before + "".join(letters) + "y" * after
        for length in range(4)
        for letters in itertools.product("aB\N{GRINNING FACE}", repeat=length)
    ]
    rows = [
        match(name, None)
        for i, name in enumerate(names)
        for _ in range([1, 2, 3, 9, 1][i % 5])
    ]
    data_dir = write_tables(tmp_path, raw_matches=rows)
    expected = list(brute_force_name_variants(data_dir))
    assert expected
    assert_rows(team_name_variants(splitting_spark, data_dir), expected)


@pytest.mark.parametrize("query", [mended_standings])
def test_name_correction_removes_only_variants_of_more_frequent_names(result, data_dir):
    not_null_filter = (
        "match_date IS NOT NULL AND team IS NOT NULL AND opponent IS NOT NULL"
    )
    sql = expand_sql_steps(
        f"SELECT DISTINCT league, team FROM {{raw_matches | staged | sides}} WHERE {not_null_filter}"
    )
    variants = {variant[:2] for variant in brute_force_name_variants(data_dir)}
    assert (
        set(collect_rows(run_duckdb(data_dir, sql)))
        - set(collect_rows(result.select("league", "team")))
        <= variants
    )
    assert (
        result.groupBy("league")
        .sum("wins", "losses")
        .filter("`sum(wins)` != `sum(losses)`")
        .isEmpty()
    )


def home_wins(team, count, league):
    return [
        match(team, f"{team[::-1]} {n}{n}", 1, 0, league=league) for n in range(count)
    ]


def test_variants_resolve_transitively_without_merging_opponents(spark, tmp_path):
    rows = [*home_wins("Alderton", 9, "chain"), *home_wins("Aldertan", 3, "chain")]
    rows += home_wins("Aldertax", 1, "chain")
    rows += [
        *home_wins("Town A", 9, "met"),
        match("Town A", "Town B", 1, 0, league="met"),
    ]
    rows += [*home_wins("Town B", 2, "met"), *home_wins("Twn B", 1, "met")]
    # City B and City C both resemble City A, but they played each other, so they cannot both map to it.
    rows += [*home_wins("City A", 9, "rivals"), *home_wins("City C", 1, "rivals")]
    rows += [match("City C", "City B", 1, 0, league="rivals")]
    # A duplicate match with a misspelled team name is counted once.
    rows += [
        *home_wins("Elm", 3, "copy"),
        home_wins("Elm", 1, "copy")[0] | {"hometeam": "elm "},
    ]
    standings_df = mended_standings(spark, write_tables(tmp_path, raw_matches=rows))
    assert_rows(
        standings_df.filter("team NOT RLIKE '[0-9]'").select("team", "wins", "losses"),
        [
            ("Alderton", 13, 0),
            ("Town A", 10, 0),
            ("Town B", 3, 1),
            ("City A", 11, 0),
            ("City B", 0, 1),
        ]
        + [("Elm", 3, 0)],
    )


def make_ranked_season(season, league, *teams):
    """Yield the matches of a double round robin in which the teams finish in the given order."""
    for (i, home), (j, away) in itertools.permutations(enumerate(teams), 2):
        yield match(
            home,
            away,
            int(i < j),
            int(j < i),
            f"1/9/{season[:2]}",
            league,
            season=season,
        )


HISTORY = [
    *make_ranked_season("9899", "T1", "Ash", "Birch", "Cedar", "Elm"),
    *make_ranked_season("9899", "T2", "Fir", "Hazel", "Larch", "Maple"),
    # Birch is renamed, Fir is promoted and renamed, Elm is relegated, and a new club replaces Maple.
    *make_ranked_season("9900", "T1", "Oak", "Ash", "Cedar", "Pine"),
    *make_ranked_season("9900", "T2", "Elm", "Hazel", "Rowan", "Larch"),
    # Oak is renamed again. Larch was due for relegation, but the shared word in the new name indicates a rename.
    *make_ranked_season("0001", "T1", "Yew", "Ash", "Cedar", "Elm"),
    *make_ranked_season("0001", "T2", "Pine", "Hazel", "Rowan", "Larch Reformed"),
    match("Cedr", "Ash", 0, 0, "2/9/99", "T1", season="9900"),
]
TIERS = [
    {
        "league_code": f"T{tier}",
        "league": f"T{tier}",
        "country": "Woodland",
        "tier": tier,
    }
    for tier in (1, 2)
]


def test_distinguishes_renames_from_relegated_clubs(spark, tmp_path):
    renames_df = club_renames(
        spark, write_tables(tmp_path, match_archive=HISTORY, leagues=TIERS)
    )
    assert_rows(
        renames_df.select(
            "old_name",
            "new_name",
            "last_season",
            "first_season",
            "evidence",
            "confidence",
            "current_name",
        ),
        [
            ("Birch", "Oak", "9899", "9900", "same_place", 0.45, "Yew"),
            ("Fir", "Pine", "9899", "9900", "same_place", 0.45, "Pine"),
            ("Oak", "Yew", "9900", "0001", "same_place", 0.9, "Yew"),
            (
                "Larch",
                "Larch Reformed",
                "9900",
                "0001",
                "shared_word",
                1.0,
                "Larch Reformed",
            ),
        ],
    )


def test_titles_carry_over_only_for_high_confidence_renames(spark, tmp_path):
    data_dir = write_tables(tmp_path, match_archive=HISTORY, leagues=TIERS)
    honours_df = club_honours(spark, data_dir)
    assert_rows(
        honours_df.filter(
            "names > 1 OR titles > 0 OR club LIKE 'Ced%' OR club = 'Birch'"
        ).drop("country"),
        [
            ("Ash", 1, 3, 3, 1, 0, "9899", "0001", 1.0),
            ("Birch", 1, 1, 1, 0, 0, "9899", "9899", 1.0),
            ("Cedar", 1, 3, 3, 0, 0, "9899", "0001", 1.0),
            ("Yew", 2, 2, 2, 2, 0, "9900", "0001", 0.9),
            ("Larch Reformed", 2, 3, 0, 0, 0, "9899", "0001", 1.0),
        ],
    )
    input_dfs = inputs.read_finished_sides(
        spark, data_dir, inputs.ARCHIVE_TABLE
    ), create_df(spark, "leagues", TIERS)
    low_confidence_df = renames.club_honours(*input_dfs, min_confidence=0).filter(
        "confidence < 0.9"
    )
    assert_rows(
        low_confidence_df.select("club", "names", "seasons", "titles"),
        [("Yew", 3, 3, 2), ("Pine", 2, 3, 0)],
    )


def test_titles_include_small_leagues_but_exclude_unfinished_seasons_and_unknown_tiers(
    spark, tmp_path
):
    rows = [*make_ranked_season("2324", "T1", "Ash", "Birch", "Cedar")]
    rows += make_ranked_season("2324", "X", "Elm", "Fir")
    rows += list(make_ranked_season("2425", "T1", "Birch", "Ash", "Cedar"))[:-1]
    leagues = [*TIERS, {"league_code": "X", "league": "X", "country": "Woodland"}]
    honours_df = club_honours(
        spark, write_tables(tmp_path, match_archive=rows, leagues=leagues)
    )
    assert_rows(
        honours_df.select(
            "club", "seasons", "top_tier_seasons", "titles", "current_leads"
        ),
        [("Ash", 2, 2, 1, 0), ("Birch", 2, 2, 0, 1), ("Cedar", 2, 2, 0, 0)]
        + [("Elm", 1, 0, 0, 0), ("Fir", 1, 0, 0, 0)],
    )


def test_ambiguous_renames_are_matched_by_position_with_low_confidence(spark, tmp_path):
    rows = [
        *make_ranked_season("2223", "T1", *"ABCDEFGH"),
        *make_ranked_season("2324", "T1", *"AXYZEFGH"),
    ]
    renames_df = club_renames(
        spark, write_tables(tmp_path, match_archive=rows, leagues=TIERS)
    )
    assert_rows(
        renames_df.select("old_name", "new_name", "confidence"),
        zip("BCD", "XYZ", [0.3] * 3, strict=True),
    )


def test_positions_are_ranked_within_each_regional_group(spark, tmp_path):
    seasons = {"2223": "ABCD", "2324": "AXCY"}
    rows = [
        row
        for group, (season, teams) in itertools.product(range(4), seasons.items())
        for row in make_ranked_season(
            season, "T1", *(f"{team}{group}" for team in teams)
        )
    ]
    renames_df = club_renames(
        spark, write_tables(tmp_path, match_archive=rows, leagues=TIERS)
    )
    assert_rows(
        renames_df.select("old_name", "new_name"),
        [(f"B{group}", f"X{group}") for group in range(4)],
    )


def test_detects_renames_injected_into_sample_archive(spark, sample_data, tmp_path):
    archive_sql = (
        "SELECT *, (season[:2]::INTEGER + 30) % 100 AS year FROM match_archive"
    )
    rows = run_duckdb(sample_data, archive_sql).to_pylist()
    home_games = Counter(
        (row["hometeam"], row["year"]) for row in rows if row["hometeam"]
    )
    eligible_team_years = {key for key, count in home_games.items() if count >= 5}
    candidates = sorted(
        key
        for key in eligible_team_years
        if (key[0], key[1] - 1) in eligible_team_years
    )
    # Give one club per year a synthetic new name that has nothing in common with its old one.
    rename_years = {}
    for team, year in random.Random(0).sample(candidates, len(candidates)):
        if team not in rename_years and year not in rename_years.values():
            rename_years[team] = year
    for row, column in itertools.product(rows, ("hometeam", "awayteam")):
        if row["year"] >= rename_years.get(row[column], math.inf):
            row[column] = f"FC {rename_years[row[column]]}"
    leagues = run_duckdb(sample_data, "FROM leagues").to_pylist()
    detected = club_renames(
        spark, write_tables(tmp_path, match_archive=rows, leagues=leagues)
    ).collect()
    predicted_names = {
        row.old_name: row.new_name for row in detected if row.old_name in rename_years
    }
    correct_count = sum(
        new == f"FC {rename_years[old]}" for old, new in predicted_names.items()
    )
    assert correct_count >= 0.8 * len(rename_years)
    # A high-confidence rename not detected in the original archive should be an injected one.
    baseline = {
        old
        for (old,) in collect_rows(club_renames(spark, sample_data).select("old_name"))
    }
    confident = [
        row
        for row in detected
        if row.confidence >= renames.HIGH_CONFIDENCE and row.old_name not in baseline
    ]
    false_positives = [
        row
        for row in confident
        if row.new_name != f"FC {rename_years.get(row.old_name)}"
    ]
    assert len(
        [row for row in false_positives if not row.old_name.startswith("FC ")]
    ) <= 0.1 * len(confident)


@pytest.mark.parametrize("query", [club_renames])
def test_name_has_at_most_one_successor_and_one_predecessor(result):
    rename_rows = result.collect()
    for name_col in ("old_name", "new_name"):
        assert len(
            {(rename.country, rename[name_col]) for rename in rename_rows}
        ) == len(rename_rows)
    assert all(
        rename.last_season[2:] == rename.first_season[:2] for rename in rename_rows
    )
