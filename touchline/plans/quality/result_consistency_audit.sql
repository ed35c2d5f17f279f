SELECT league, match_id, rule, count(*) AS n_rows
FROM (
    SELECT league, match_id, unnest([
        if(result NOT IN ('H', 'D', 'A'), 'unknown_result', NULL),
        if(list_position(['A', 'D', 'H'], result) - 2 <> sign(home_goals - away_goals),
            'result_contradicts_goals', NULL),
        if(list_count([home_goals::VARCHAR, away_goals::VARCHAR, result]) IN (1, 2), 'incomplete_score',
            NULL),
        if(least(home_goals, away_goals) < 0, 'negative_goals', NULL),
        if(hthg > home_goals OR htag > away_goals, 'half_time_above_full_time', NULL),
        if(hst > hsh OR ast > ash, 'on_target_above_shots', NULL),
        if(home_team = away_team, 'plays_itself', NULL)
    ]) AS rule
    FROM {raw_matches | staged}
)
WHERE rule IS NOT NULL
GROUP BY ALL
