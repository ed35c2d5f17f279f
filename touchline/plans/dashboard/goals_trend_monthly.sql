SELECT request_id, month, avg(m.total_goals) AS avg_goals,
    coalesce(sum(m.total_goals), 0)::BIGINT AS total_goals, count(m.total_goals) AS matches
FROM {dashboard_requests | selected_leagues} JOIN {raw_matches | staged | enriched} AS m USING (league)
GROUP BY request_id, month
