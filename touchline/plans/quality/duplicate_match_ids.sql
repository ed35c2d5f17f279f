SELECT match_id, count(*) AS n_rows, count(DISTINCT league) AS n_leagues,
    count(DISTINCT struct_pack(home_goals, away_goals, result)) AS n_scores
FROM {raw_matches | staged}
GROUP BY match_id
HAVING count(*) > 1
