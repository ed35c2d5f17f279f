SELECT league, match_date, home_team, away_team, season, home_goals, away_goals, result, extracted_at,
    count(*) OVER fixture AS n_rows,
    count(DISTINCT struct_pack(home_goals, away_goals, result)) OVER fixture AS n_scores
FROM {match_archive | staged}
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
WINDOW fixture AS (PARTITION BY league, match_date, home_team, away_team)
QUALIFY row_number() OVER (
    fixture ORDER BY extracted_at DESC, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST,
    result DESC NULLS LAST, season DESC
) = 1
