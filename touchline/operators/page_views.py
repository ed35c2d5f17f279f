"""Compute dashboard panels in batch for a table of page view requests.

A request has ``request_id``, ``selected_leagues``, ``team_a`` and ``team_b`` columns. It is exploded into
*scopes*: one per selected league, or a single all-leagues scope if none are selected.
Matches are pre-aggregated per scope to avoid joining requests to individual matches. Frequently requested
scopes are hot keys, which are handled with salted joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    substr,
    to_json,
    transform,
    trunc,
    try_divide,
    unhex,
    when,
)

from touchline.functions.arithmetic import ratio_or_zero, sums
from touchline.functions.calendar import month_label, week_label
from touchline.operators.ordering import top_n_per_group
from touchline.operators.reports import Selection, comparison_rates, team_stats
from touchline.operators.skew import find_hot_keys, salted_join
from touchline.sources.scratch import checkpointed
from touchline.sources.tables import literal_table

RECENT_MATCHES = 100
PREVIEW_LEAGUES = 3
PREVIEW_TEAMS = 5

# The comparison chart's axis limit, as a multiple of its largest value.
AXIS_HEADROOM = 1.2

PERIOD_LABELS = {"week": week_label, "month": month_label}


def create_request_table(
    spark: SparkSession,
    leagues: Selection = None,
    team_a: str | None = None,
    team_b: str | None = None,
) -> DataFrame:
    """Create a one-row request table for serving a single user."""
    schema = "request_id bigint, selected_leagues array<string>, team_a string, team_b string"
    return literal_table(spark, [(0, list(leagues or ()), team_a, team_b)], schema)


def _all_leagues_scope() -> Column:
    return lit("*")


def _league_scope(league: Column | str) -> Column:
    return concat(lit("="), league)


def _normalized_scopes() -> Column:
    """Return a request's scopes, deduplicated and sorted so that equivalent selections compare equal."""
    selected = col("selected_leagues")
    league_scopes = transform(
        sort_array(array_distinct(array_compact(selected))), _league_scope
    )
    return when(size(selected) > 0, league_scopes).otherwise(
        array(_all_leagues_scope())
    )


def _explode_scopes(requests: DataFrame, *columns: Column | str) -> DataFrame:
    return requests.select(
        "request_id", *columns, explode(_normalized_scopes()).alias("scope")
    )


def _sum_by_request(
    scopes: DataFrame, per_league: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum metrics keyed by league and ``by`` over each request's scopes.

    Any ``by`` column that is also in ``scopes`` acts as a request filter and becomes part of the join key.
    """
    aggregates = sums(
        *(column for column in per_league.columns if column not in ("league", *by))
    )
    exploded = per_league.withColumn(
        "scope", explode(array(_league_scope("league"), _all_leagues_scope()))
    )
    per_scope = exploded.groupBy("scope", *by).agg(*aggregates)
    join_key = ["scope", *(column for column in by if column in scopes.columns)]
    joined = salted_join(scopes, per_scope, join_key, null_safe=False)
    group_key = dict.fromkeys(
        column for column in (*scopes.columns, *by) if column != "scope"
    )
    return joined.groupBy(*group_key).agg(*aggregates)


def _sum_by_request_zero_filled(
    requests: DataFrame, per_league: DataFrame
) -> DataFrame:
    totals = _sum_by_request(_explode_scopes(requests), per_league)
    return requests.select("request_id").join(totals, "request_id", "left").fillna(0)


def kpis_from_matches(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each request's KPIs from enriched matches. The mean excludes matches with no recorded score."""
    per_league = matches.groupBy("league").agg(
        count("*").alias("total_matches"),
        count("total_goals").alias("scored_matches"),
        *sums("total_goals", "home_goals", "away_goals"),
        lit(1).alias("active_leagues"),
    )
    return _sum_by_request_zero_filled(requests, per_league).select(
        "request_id",
        "total_matches",
        try_divide("total_goals", "scored_matches").alias("avg_goals"),
        ratio_or_zero("home_goals", col("home_goals") + col("away_goals"), 100).alias(
            "home_goal_pct"
        ),
        "active_leagues",
    )


def kpis_from_marts(requests: DataFrame, scorers: DataFrame) -> DataFrame:
    """Compute each request's KPIs from the scorers mart. Matches with no recorded score lower the mean.

    The scorers mart has the same teams and match counts as the standings, which avoids reading both.
    """
    per_league = scorers.groupBy("league").agg(
        *sums("matches_played", "total_goals"), count("*").alias("teams_tracked")
    )
    total_matches = expr("matches_played DIV 2")
    return _sum_by_request_zero_filled(requests, per_league).select(
        "request_id",
        total_matches.alias("total_matches"),
        "total_goals",
        ratio_or_zero("total_goals", total_matches).alias("avg_goals"),
        "teams_tracked",
    )


def goals_trend(requests: DataFrame, matches: DataFrame, period: str) -> DataFrame:
    """Compute each request's goals per match by ``week`` or ``month``, excluding matches with no recorded score."""
    per_league = matches.groupBy(
        "league", trunc("match_date", period).alias("start")
    ).agg(count("total_goals").alias("matches"), *sums("total_goals"))
    return _sum_by_request(_explode_scopes(requests), per_league, ["start"]).select(
        "request_id",
        PERIOD_LABELS[period]("start").alias(period),
        try_divide("total_goals", "matches").alias("avg_goals"),
        "total_goals",
        "matches",
    )


def team_comparison(requests: DataFrame, sides: DataFrame) -> DataFrame:
    """Compare both teams' rates within each request's leagues. Omit requests unless both have played there."""
    pairs = requests.withColumnsRenamed({"team_a": "a", "team_b": "b"})
    teams = pairs.unpivot(
        ["request_id", "selected_leagues"], ["a", "b"], "side", "team"
    )
    scopes = _explode_scopes(teams.dropna(subset="team"), "side", "team")
    team_totals = _sum_by_request(scopes, team_stats(sides, ["league"]), ["team"])
    rates = comparison_rates()
    request_window = Window.partitionBy("request_id")
    return (
        team_totals.withColumns(rates)
        .withColumn(
            "axis_max", AXIS_HEADROOM * F.max(greatest(*rates)).over(request_window)
        )
        .withColumn("sides", count("*").over(request_window))
        .filter("sides = 2")
        .select(
            "request_id",
            "side",
            "team",
            "matches",
            "goals_for",
            "wins",
            *rates,
            "axis_max",
        )
    )


def team_fixtures(requests: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the matches of ``team_a`` within each request's leagues, from that team's perspective."""
    join_key = ["league", "team"]
    output_columns = [
        "match_date",
        "venue",
        "opponent",
        "goals_for",
        "goals_against",
        "result",
    ]
    scopes = _explode_scopes(requests, col("team_a").alias("team")).dropna(
        subset="team"
    )
    team_counts = checkpointed(sides.groupBy(*join_key).count())
    is_wildcard = col("scope") == _all_leagues_scope()
    explicit = (
        scopes.filter(~is_wildcard)
        .withColumn("league", substr("scope", lit(2)))
        .drop("scope")
    )
    expanded = salted_join(
        scopes.filter(is_wildcard), team_counts, ["team"], null_safe=False
    ).select(*explicit.columns)
    requested = checkpointed(explicit.union(expanded))

    # A team can be a hot key in both requests and matches, so each side is salted and replicated for the other.
    request_skew = find_hot_keys(requested, join_key)
    match_skew = find_hot_keys(team_counts, join_key, weight="count")
    matches = sides.select(*join_key, *output_columns)
    if request_skew:
        requested = request_skew.scatter(requested, "share")
        matches = request_skew.replicate(matches, "share")
    fixtures = salted_join(
        matches,
        requested,
        [*join_key, "share"] if request_skew else join_key,
        hot=match_skew,
    )
    return fixtures.select("request_id", "league", *output_columns)


def recent_matches(
    requests: DataFrame, matches: DataFrame, n: int = RECENT_MATCHES
) -> DataFrame:
    """Return the latest ``n`` matches across each request's leagues. Null dates sort last."""
    tiebreakers = [
        "league",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "result",
    ]
    order = [desc_nulls_last("match_date"), *map(asc_nulls_last, tiebreakers)]
    columns = ["match_date", *tiebreakers, "total_goals"]
    per_league = checkpointed(
        top_n_per_group(matches.select(*columns), ["league"], order, n, "position")
    )
    overall = (
        per_league.orderBy(*order).limit(n).withColumn("scope", _all_leagues_scope())
    )
    per_scope = (
        per_league.withColumn("scope", _league_scope("league"))
        .union(overall)
        .drop("position")
    )

    # Many requests select the same leagues, so compute the top n only once per distinct selection.
    selections = requests.select("request_id", _normalized_scopes().alias("scopes"))
    selections = selections.withColumn("selection", unhex(sha2(to_json("scopes"), 256)))
    scopes = (
        selections.drop("request_id")
        .distinct()
        .select("selection", explode("scopes").alias("scope"))
    )

    def join_with_fanout(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        return salted_join(
            df,
            lookup,
            [join_key],
            hot=find_hot_keys(df, [join_key], lit(n)),
            null_safe=False,
        )

    # Join partitions are sized by the input, but the join fans out, so rebalance its output before sorting.
    candidates = join_with_fanout(scopes, per_scope, "scope").hint(
        "rebalance", "selection"
    )
    latest = top_n_per_group(candidates, ["selection"], order, n, "position")
    per_request = join_with_fanout(selections.drop("scopes"), latest, "selection")
    return per_request.select("request_id", "position", *columns)


def standings_preview(
    requests: DataFrame,
    standings: DataFrame,
    n: int = PREVIEW_TEAMS,
    max_leagues: int = PREVIEW_LEAGUES,
) -> DataFrame:
    """Return the top ``n`` teams in each request's first ``max_leagues`` leagues. An empty list yields no rows."""
    selected = posexplode(F.slice("selected_leagues", 1, max_leagues)).alias(
        "place", "league"
    )
    top_standings = standings.filter(col("rank") <= n)
    leaders = salted_join(
        requests.select("request_id", selected),
        top_standings,
        ["league"],
        null_safe=False,
    )
    output_columns = [
        "league",
        "rank",
        "team",
        "points",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
    ]
    return leaders.select(
        "request_id", (col("place") + 1).alias("position"), *output_columns
    )
