"""Detect club renames by linking old and new names across seasons.

The source has no club identifiers, and a new name need not resemble the old one. A rename is inferred when
a name disappears although its club qualified for the next season, and a previously unseen name replaces it.

League positions are compared within a *pyramid*: a connected component of a country's match graph. This
usually covers all of its tiers, but each regional group of an open league is a separate pyramid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    median,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from touchline.functions.arithmetic import sums
from touchline.functions.parsing import STAGING_PIVOT
from touchline.operators.graph import connected_components
from touchline.operators.history import with_league_details
from touchline.operators.marts import standings_order
from touchline.operators.mending import rename_teams, build_canonical_name_map
from touchline.operators.ordering import top_n_per_group, with_row_numbers
from touchline.operators.reports import RELEGATION_PLACES
from touchline.operators.skew import (
    find_hot_keys,
    join_on,
    salted_join,
    with_group_totals,
)
from touchline.operators.staging import by_venue
from touchline.sources.scratch import checkpointed

# Confidence score by evidence type, for a link with no competing candidates.
CONFIDENCE_BY_EVIDENCE = {"shared_word": 1.0, "same_place": 0.9, "last_vacancy": 0.6}

# Minimum link confidence required to merge club histories.
HIGH_CONFIDENCE = 0.9

_CLUB_KEY = ["country", "team"]
_PYRAMID_YEAR_KEY = ["country", "pyramid", "year"]
_DIVISION_KEY = [*_PYRAMID_YEAR_KEY, "tier"]
_RANKING_METRICS = ["points", "goal_diff", "goals_for"]


def detect_club_renames(sides: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return one row per rename in the sides of finished, archived matches, with the club's ``current_name``.

    ``evidence`` is the first of these rules that matches:

    - ``shared_word``: the two names share a word that no other club has used.
    - ``same_place``: the new name appeared in the tier where the old one was expected to play.
    - ``last_vacancy``: the new name appeared above the lowest tier, where no new club starts, and is matched
      to a remaining old name by elimination.

    A club in the relegation places of the lowest tier is assumed to have dropped out. Multiple candidates
    are paired in order of league position, and ``confidence`` is divided by the number of candidates.
    Misspellings are merged first. Stand-in names, which have under a third of their division's median
    number of matches, are excluded as both old and new names.
    """
    return _with_current_name(_infer_renames(_club_seasons(sides, leagues))).drop(
        "year"
    )


def club_honours(
    sides: DataFrame, leagues: DataFrame, min_confidence: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Aggregate each club's seasons and pyramid titles across all its names, keyed by its current name.

    Names are merged through renames of at least ``min_confidence``, and the club's ``confidence`` is the
    minimum over those renames. First place in a known top tier counts towards ``titles`` if the season was
    completed, and towards ``current_leads`` otherwise.
    """
    seasons = _club_seasons(sides, leagues)
    links = _with_current_name(
        _infer_renames(seasons).filter(col("confidence") >= min_confidence)
    )
    name_lookup = links.select(
        "country", col("old_name").alias("team"), "current_name", "confidence"
    )
    is_leader = col("top_tier") & (col("rank") == 1)
    return (
        salted_join(seasons, name_lookup, _CLUB_KEY, "left")
        .groupBy("country", coalesce("current_name", "team").alias("club"))
        .agg(
            count_distinct("team").alias("names"),
            count("*").alias("seasons"),
            count_if("top_tier").alias("top_tier_seasons"),
            count_if(is_leader & col("completed")).alias("titles"),
            count_if(is_leader & ~col("completed")).alias("current_leads"),
            min_by("season", "year").alias("first_season"),
            max_by("season", "year").alias("last_season"),
            coalesce(F.min("confidence"), lit(1.0)).alias("confidence"),
        )
    )


def _enrich_sides(sides: DataFrame, leagues: DataFrame) -> DataFrame:
    """Canonicalize team names, add ``country``, ``tier`` and ``year``, and checkpoint the result."""
    start_year = left("season", lit(2)).try_cast("int")
    derived_cols = {
        # Treat a league with an unknown tier as its own single-tier country.
        "country": coalesce(
            when(col("tier").isNotNull(), col("country")), "league_code"
        ),
        "tier": coalesce("tier", lit(1)).cast("long"),
        "top_tier": col("tier").eqNullSafe(1),
        "year": start_year + when(start_year < STAGING_PIVOT, 2000).otherwise(1900),
    }
    # The length prefix keeps the composite key unambiguous, whatever characters the code or season contains.
    season_key = concat_ws(
        ":", coalesce(length("league_code"), lit(-1)), "league_code", "season"
    )
    side_cols = ["season", "team", "opponent", "venue", *_RANKING_METRICS]
    keyed_df = checkpointed(
        sides.select(season_key.alias("league"), "league_code", *side_cols)
    )
    canonical_df = rename_teams(
        keyed_df, build_canonical_name_map(keyed_df), ["team", "opponent"]
    )
    # Drop leagues without matches so that they cannot push the lookup over the broadcast threshold.
    league_codes = keyed_df.select("league_code").distinct()
    lookup = checkpointed(join_on(leagues, league_codes, ["league_code"], "left_semi"))
    return checkpointed(
        with_league_details(canonical_df, lookup)
        .withColumns(derived_cols)
        .select(*derived_cols, *side_cols)
    )


def _aggregate_division_totals(sides: DataFrame) -> DataFrame:
    """Aggregate each club's totals by year and tier. ``pairings`` counts distinct (opponent, venue) pairs.

    Pairings are aggregated separately, because a distinct count would carry every total for each pairing.
    """
    group_cols = [*_CLUB_KEY, "year", "tier"]
    venue_count = bit_count(bit_or(by_venue(lit(1), lit(2)))).alias("pairings")
    pairings = (
        sides.groupBy(*group_cols, "opponent")
        .agg(venue_count)
        .groupBy(*group_cols)
        .agg(*sums("pairings"))
    )
    totals = sides.groupBy(*group_cols, "season", "top_tier").agg(
        *sums(*_RANKING_METRICS)
    )
    grouped = totals.unionByName(pairings, allowMissingColumns=True).groupBy(
        *group_cols
    )
    return grouped.agg(
        F.min("season").alias("season"),
        bool_or("top_tier").alias("top_tier"),
        *sums("pairings", *_RANKING_METRICS),
    ).withColumnRenamed("goal_diff", "goal_difference")


def _club_seasons(sides: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return each club's division, ``rank`` and division size (``teams``) per season start ``year``.

    A season is ``completed`` if every pairing has been played home and away. Archives have missing matches,
    so half of that is enough once a later season has started.
    """
    enriched_df = _enrich_sides(sides, leagues)
    main_tier = top_n_per_group(
        _aggregate_division_totals(enriched_df),
        [*_CLUB_KEY, "year"],
        [desc("pairings"), "tier"],
        1,
        "choice",
    )
    edges = checkpointed(
        enriched_df.select(col("country").alias("graph"), "team", "opponent").distinct()
    )
    seasons = checkpointed(
        join_on(
            main_tier,
            connected_components(edges).toDF(*_CLUB_KEY, "pyramid"),
            _CLUB_KEY,
        )
    )
    with_median_df = with_group_totals(
        seasons, _DIVISION_KEY, median("pairings").alias("usual")
    )
    flagged_df = with_median_df.withColumn(
        "stands_in", 3 * col("pairings") < col("usual")
    )
    ranked_df = with_row_numbers(
        flagged_df, _DIVISION_KEY, rank=["stands_in", *standings_order()]
    )
    member_pairings = when(~col("stands_in"), col("pairings"))
    agg_exprs = count(member_pairings).alias("teams"), F.min(member_pairings).alias(
        "fewest"
    )
    with_counts_df = with_group_totals(ranked_df, _DIVISION_KEY, *agg_exprs)
    opponent_count = col("teams") - 1
    is_past = col("year") < seasons.agg(F.max("year")).first()[0]
    is_completed = when(is_past, col("usual") >= opponent_count).otherwise(
        col("fewest") >= 2 * opponent_count
    )
    output_cols = [
        "season",
        "team",
        "rank",
        "teams",
        "top_tier",
        "stands_in",
        is_completed.alias("completed"),
    ]
    return checkpointed(with_counts_df.select(*_DIVISION_KEY, *output_cols))


def _infer_renames(seasons: DataFrame) -> DataFrame:
    seasons = seasons.filter("NOT stands_in")
    standing = struct("year", "pyramid", "season", "tier", "rank", "teams", "team")
    spans = checkpointed(
        seasons.groupBy(*_CLUB_KEY).agg(
            F.min(standing).alias("new"), F.max(standing).alias("old")
        )
    )
    links = checkpointed(_match_by_shared_words(spans))
    leavers = checkpointed(
        _project_next_division(spans.select("country", "old.*"), seasons)
    )
    joiners = spans.select("country", "new.*", col("new.tier").alias("played_tier"))
    lowest_tiers = seasons.groupBy(*_PYRAMID_YEAR_KEY).agg(
        F.max("tier").alias("lowest_tier")
    )
    upper_tier_joiners = salted_join(joiners, lowest_tiers, _PYRAMID_YEAR_KEY).filter(
        "tier < lowest_tier"
    )
    rules = [
        ("same_place", joiners, _DIVISION_KEY),
        ("last_vacancy", upper_tier_joiners, _PYRAMID_YEAR_KEY),
    ]
    for evidence, candidates, group_cols in rules:
        unmatched_old = leavers.join(
            links.withColumnRenamed("old_name", "team"), _CLUB_KEY, "left_anti"
        )
        unmatched_new = candidates.join(
            links.withColumnRenamed("new_name", "team"), _CLUB_KEY, "left_anti"
        )
        links = checkpointed(
            links.union(
                _match_leavers_to_joiners(
                    unmatched_old, unmatched_new, group_cols, evidence
                )
            )
        )
    return links


def _build_rename_links(
    pairs: DataFrame, evidence: str, candidate_count: Column
) -> DataFrame:
    """Build rename links from pairs of one name's last standing (``old``) and another's first (``new``)."""
    return pairs.select(
        "country",
        col("old.team").alias("old_name"),
        col("new.team").alias("new_name"),
        col("old.season").alias("last_season"),
        col("new.season").alias("first_season"),
        "new.year",
        lit(evidence).alias("evidence"),
        (CONFIDENCE_BY_EVIDENCE[evidence] / candidate_count).alias("confidence"),
    )


def _match_by_shared_words(spans: DataFrame) -> DataFrame:
    words = array_distinct(regexp_extract_all(lower("team"), lit(r"\p{L}{4,}"), 0))
    # Count words across all countries, because a common word like "United" may be rare in a small one.
    pairs = (
        spans.withColumn("word", explode(words))
        .groupBy("word")
        .agg(
            count("*").alias("clubs"),
            when(F.min("country") == F.max("country"), F.min("country")).alias(
                "country"
            ),
            F.min("old").alias("old"),
            F.max("new").alias("new"),
        )
        .filter("clubs = 2 AND country IS NOT NULL AND new.year = old.year + 1")
    )
    links = _build_rename_links(pairs, "shared_word", lit(1))
    # Mergers and splits link a name to several others. Deduplicate so that only one continues the history.
    for key_col, order_col in (("old_name", "new_name"), ("new_name", "old_name")):
        links = top_n_per_group(
            links, ["country", key_col], [order_col], 1, "choice"
        ).drop("choice")
    return links


def _project_next_division(leavers: DataFrame, seasons: DataFrame) -> DataFrame:
    """Project each leaver's next year and tier from its last standing, dropping those with no expected tier."""
    tier = col("tier")
    next_seasons = seasons.select(
        *_CLUB_KEY, (col("year") - 1).alias("year"), tier.alias("next_tier")
    )
    tier_change = col("next_tier") - tier
    move_counts = (
        join_on(seasons, next_seasons, [*_CLUB_KEY, "year"], "left")
        .groupBy(*_DIVISION_KEY)
        .agg(
            count_if(tier_change == -1).alias("up"),
            count_if(tier_change == 1).alias("down"),
        )
    )
    relegations = move_counts.select(
        *_PYRAMID_YEAR_KEY, (tier + 1).alias("tier"), col("down").alias("from_above")
    )
    promotions = move_counts.select(
        *_PYRAMID_YEAR_KEY, (tier - 1).alias("tier"), col("up").alias("from_below")
    )
    transitions = move_counts.join(relegations, _DIVISION_KEY, "left").join(
        promotions, _DIVISION_KEY, "left"
    )

    # Promotions and relegations balance, so the opposite count reveals a club that changed both tier and name.
    rank_from_bottom = col("teams") - col("rank") + 1
    relegation_places = least(lit(RELEGATION_PLACES), ceil(col("teams") / 4))
    expected_tier = (
        when(col("rank") <= greatest("up", "from_above"), tier - 1)
        .when(rank_from_bottom <= greatest("down", "from_below"), tier + 1)
        .when(
            col("from_below").isNotNull() | (rank_from_bottom > relegation_places), tier
        )
    )
    joined_df = salted_join(
        leavers, transitions, _DIVISION_KEY, hot=find_hot_keys(seasons, _DIVISION_KEY)
    )
    projected_df = joined_df.withColumns(
        {"played_tier": tier, "tier": expected_tier, "year": col("year") + 1}
    )
    return projected_df.filter(tier.isNotNull())


def _match_leavers_to_joiners(
    leavers: DataFrame, joiners: DataFrame, group_cols: Sequence[str], evidence: str
) -> DataFrame:
    def rank_clubs(clubs: DataFrame, alias: str) -> DataFrame:
        ranked_df = with_row_numbers(
            clubs, group_cols, place=["played_tier", "rank", "team"]
        )
        with_counts_df = with_group_totals(
            ranked_df, group_cols, count("*").alias(f"{alias}_clubs")
        )
        club = struct("team", "season", "year").alias(alias)
        return with_counts_df.select(*group_cols, "place", club, f"{alias}_clubs")

    pairs = join_on(
        rank_clubs(leavers, "old"),
        rank_clubs(joiners, "new"),
        [*group_cols, "place"],
        null_safe=False,
    )
    return _build_rename_links(pairs, evidence, greatest("old_clubs", "new_clubs"))


def _with_current_name(links: DataFrame) -> DataFrame:
    """Add ``current_name``, the latest name in each chain of renames."""
    edges = links.select("country", "old_name", "new_name").toDF(
        "graph", "team", "opponent"
    )
    components = connected_components(
        edges.union(edges.select("graph", "opponent", "team"))
    )
    chains = checkpointed(
        links.join(
            components.toDF("country", "old_name", "club"), ["country", "old_name"]
        )
    )
    latest_name = max_by("new_name", "year").alias("current_name")
    return with_group_totals(chains, ["country", "club"], latest_name).drop("club")
