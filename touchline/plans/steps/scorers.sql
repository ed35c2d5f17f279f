-- The scoring profiles of some sides. Rounding is done in integers, so that halves are exact.
SELECT league, team, matches_played, total AS total_goals,
    sign(total) * ((200 * abs(total) + known) // (2 * known)) / 100 AS goals_per_match,
    home AS home_goals, away AS away_goals,
    sign(home * total) * ((2000 * abs(home) + abs(total)) // nullif(2 * abs(total), 0)) / 10
        AS home_goals_pct,
    sign(away * total) * ((2000 * abs(away) + abs(total)) // nullif(2 * abs(total), 0)) / 10
        AS away_goals_pct,
    max_goals_in_match, high_scoring_matches,
    row_number() OVER (
        PARTITION BY league ORDER BY total DESC NULLS FIRST, total / known DESC NULLS FIRST, team NULLS LAST
    ) AS league_rank,
    CASE WHEN matches_played >= 5 THEN
        row_number() OVER (PARTITION BY league ORDER BY total / known DESC NULLS FIRST, team NULLS LAST)
    END AS efficiency_rank
FROM (
    SELECT league, team, count(*) AS matches_played,
        sum(goals_for)::BIGINT AS total, nullif(count(goals_for), 0) AS known,
        (sum(goals_for) FILTER (venue = 'home'))::BIGINT AS home,
        (sum(goals_for) FILTER (venue = 'away'))::BIGINT AS away,
        max(goals_for) AS max_goals_in_match, count(*) FILTER (goals_for >= 3) AS high_scoring_matches
    FROM {input}
    GROUP BY league, team
)
