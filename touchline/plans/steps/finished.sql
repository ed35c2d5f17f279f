-- The staged rows that are finished matches.
SELECT * FROM {input}
WHERE match_date IS NOT NULL AND home_team <> away_team
    AND home_goals >= 0 AND away_goals >= 0 AND result IN ('H', 'D', 'A')
