SELECT request_id, position, league, rank, team, points, wins, draws, losses, goals_for, goals_against
FROM (SELECT request_id, unnest([1, 2, 3]) AS position, unnest(selected_leagues[:3]) AS league
    FROM dashboard_requests)
JOIN {raw_matches | staged | sides | standings} USING (league)
WHERE rank <= 5
