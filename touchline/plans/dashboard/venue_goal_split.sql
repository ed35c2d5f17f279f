SELECT league, count(*) AS teams,
    coalesce(sum(home_goals), 0)::BIGINT AS home_goals, coalesce(sum(away_goals), 0)::BIGINT AS away_goals
FROM {raw_matches | staged | sides | scorers}
WHERE league <> 'Championship' AND league_rank <= 15
GROUP BY league
