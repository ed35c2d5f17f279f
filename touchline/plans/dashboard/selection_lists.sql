SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name) AS position,
    position <= if(kind = 'league', 3, 2) AS is_default
FROM (
    SELECT 'league' AS kind, league AS name FROM raw_matches WHERE league <> 'Championship'
    UNION
    SELECT 'team', unnest([hometeam, awayteam]) FROM raw_matches
)
WHERE name IS NOT NULL
