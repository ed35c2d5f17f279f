SELECT league, week, avg(m.total_goals) AS avg_goals,
    coalesce(sum(m.total_goals), 0)::BIGINT AS total_goals, count(m.total_goals) AS matches
FROM {result_feed | standing_updates | staged | enriched} AS m
GROUP BY league, week
