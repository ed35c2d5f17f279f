WITH pooled AS (
    SELECT request_id, (coalesce(sum(matches_played), 0) // 2)::BIGINT AS total_matches,
        coalesce(sum(total_goals), 0)::BIGINT AS total_goals, count(league) AS teams_tracked
    FROM dashboard_requests
    LEFT JOIN ({dashboard_requests | selected_leagues} JOIN {raw_matches | staged | sides | scorers}
        USING (league)) USING (request_id)
    GROUP BY request_id
)
SELECT request_id, total_matches, total_goals,
    if(total_matches > 0, total_goals / total_matches, 0) AS avg_goals, teams_tracked
FROM pooled
