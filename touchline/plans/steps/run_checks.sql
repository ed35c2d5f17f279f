-- One row per run of some downloads, with its header names and the outcome of each check.
WITH headers AS (
    SELECT run_date, list_distinct(flatten(list(header))) AS names FROM {input | parsed_files} WHERE readable
    GROUP BY run_date
),
counted AS (
    SELECT run_date, count(*) AS n_rows, count(*) FILTER (hometeam IS NULL OR awayteam IS NULL) AS teamless
    FROM {input | extracted}
    GROUP BY run_date
)
SELECT run_date, names,
    n_rows IS NOT NULL AS row_count,
    coalesce(list_contains(names, 'HomeTeam'), false) AS has_home_team,
    coalesce(list_contains(names, 'AwayTeam'), false) AS has_away_team,
    coalesce(list_contains(names, 'Date'), false) AS has_date,
    has_home_team AND has_away_team AND coalesce(teamless, 0) = 0 AS no_null_teams,
    row_count AND has_date AND no_null_teams AS run_passed
FROM (SELECT DISTINCT run_date FROM {input}) LEFT JOIN headers USING (run_date) LEFT JOIN counted
    USING (run_date)
