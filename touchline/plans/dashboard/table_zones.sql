SELECT league, rank, team, matches_played AS mp, wins AS w, draws AS d, losses AS l,
    goals_for AS gf, goals_against AS ga, goal_difference AS gd, points AS pts,
    CASE
        WHEN rank <= 4 THEN 'champions_league'
        WHEN rank > count(*) OVER (PARTITION BY league) - 3 THEN 'relegation'
        ELSE 'mid_table'
    END AS zone
FROM {raw_matches | staged | sides | standings}
WHERE league <> 'Championship'
ORDER BY league, rank
