SELECT DISTINCT update_id, published_at, withdrawn, match_id, league, match_date,
    home_team, away_team, home_goals, away_goals, result,
    CASE
        WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
        WHEN match_date IS NULL THEN 'bad_date'
        WHEN list_count([fthg, ftag]) > list_count([home_goals, away_goals]) THEN 'bad_goals'
        ELSE 'ok'
    END AS status
FROM {result_feed | staged}
