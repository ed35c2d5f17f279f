SELECT league, league_rank AS rank, team, total_goals AS goals, goals_per_match AS gpg,
    matches_played AS mp, home_goals AS home, away_goals AS away
FROM {raw_matches | staged | sides | scorers}
WHERE league <> 'Championship' AND league_rank <= 15
ORDER BY league, league_rank
