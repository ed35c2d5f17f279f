WITH everyone AS {raw_matches | staged | sides}
SELECT s.league, s.team, s.matches_played, points, goals_for, rank,
    total_goals, league_rank, efficiency_rank, form_last_5, form_rank
FROM {everyone | standings} AS s
JOIN {everyone | scorers} AS g ON g.league = s.league AND g.team IS NOT DISTINCT FROM s.team
LEFT JOIN {everyone | form} AS f ON f.league = s.league AND f.team IS NOT DISTINCT FROM s.team
