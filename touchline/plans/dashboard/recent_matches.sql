SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY match_date DESC NULLS LAST, league, home_team NULLS LAST, away_team NULLS LAST,
            home_goals NULLS LAST, away_goals NULLS LAST, result NULLS LAST
    )::INTEGER AS position,
    match_date, league, home_team, away_team, home_goals, away_goals, result, total_goals
FROM {dashboard_requests | selected_leagues} JOIN {raw_matches | staged | enriched} USING (league)
QUALIFY position <= 100
