WITH asked AS (
    SELECT request_id, league, unnest(['a', 'b']) AS side, unnest([team_a, team_b]) AS team
    FROM {dashboard_requests | selected_leagues}
),
rates AS (
    SELECT request_id, side, team, count(*) AS matches,
        coalesce(sum(s.goals_for), 0)::BIGINT AS goals_for, sum(win)::BIGINT AS wins,
        coalesce(sum(s.goals_for), 0) / count(*) AS goals_per_match,
        coalesce(sum(goals_against), 0) / count(*) AS conceded_per_match,
        100 * sum(win) / count(*) AS win_pct,
        100 * sum(draw) / count(*) AS draw_pct,
        if(sum(s.goals_for) > 0, 100 * coalesce(sum(s.goals_for) FILTER (venue = 'home'),
            0) / sum(s.goals_for), 0) AS home_goals_pct
    FROM asked JOIN {raw_matches | staged | sides} AS s USING (league, team)
    GROUP BY request_id, side, team
)
SELECT *, 1.2 * max(greatest(goals_per_match, conceded_per_match, win_pct, draw_pct,
    home_goals_pct)) OVER request AS axis_max
FROM rates
WINDOW request AS (PARTITION BY request_id)
QUALIFY count(*) OVER request = 2
