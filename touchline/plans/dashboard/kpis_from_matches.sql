WITH pooled AS (
    SELECT request_id, count(league) AS total_matches, avg(total_goals) AS avg_goals,
        count(DISTINCT league) AS active_leagues,
        coalesce(sum(home_goals), 0) AS home, coalesce(sum(away_goals), 0) AS away
    FROM dashboard_requests
    LEFT JOIN ({dashboard_requests | selected_leagues} JOIN {raw_matches | staged | enriched} USING (league))
        USING (request_id)
    GROUP BY request_id
)
SELECT request_id, total_matches, avg_goals,
    if(home + away > 0, 100 * home / (home + away), 0) AS home_goal_pct, active_leagues
FROM pooled
