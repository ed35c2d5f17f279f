WITH first_leagues AS (SELECT DISTINCT league FROM raw_matches WHERE league <> 'Championship'
    ORDER BY league LIMIT 3),
teams AS (SELECT list_sort(list_distinct(list(hometeam) || list(awayteam))) AS names FROM raw_matches),
figures AS (
    SELECT count(*) AS total_matches, avg(home_goals + away_goals) AS from_raw,
        (coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0)) / count(*) AS from_marts
    FROM {raw_matches | staged}
    WHERE league IN (FROM first_leagues) OR NOT EXISTS (FROM first_leagues)
    HAVING count(*) > 0
)
SELECT unnest(['both', 'raw_only', 'marts_only']) AS situation,
    unnest(['marts', 'raw', 'marts']) AS list_source,
    unnest(['raw', 'raw', 'marts']) AS kpi_source,
    (SELECT coalesce(string_agg(league, '|' ORDER BY league), '') FROM first_leagues) AS leagues,
    (SELECT names[1] FROM teams) AS team_a,
    (SELECT names[2] FROM teams) AS team_b,
    total_matches,
    unnest([from_raw, from_raw, from_marts]) AS avg_goals
FROM figures
