SELECT league, match_date, home_team, away_team, home_goals, away_goals, result, total_goals, month, week,
    season
FROM {raw_matches | staged | enriched}
