SELECT request_id, league, match_date, venue, opponent, goals_for, goals_against, result
FROM {dashboard_requests | selected_leagues} JOIN {raw_matches | staged | enriched | sides} USING (league)
WHERE team = team_a
