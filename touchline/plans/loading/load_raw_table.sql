WITH runs AS (
    SELECT *, max(run_date) FILTER (run_passed) OVER (ORDER BY run_date) AS published_run
    FROM {league_files | run_checks}
),
sizes AS (
    SELECT run_date, count(*) AS n_rows, count(DISTINCT league_code) AS n_leagues
    FROM {league_files | extracted}
    GROUP BY run_date
)
SELECT runs.run_date, runs.run_passed AS loaded, runs.published_run,
    coalesce(n_rows, 0) AS published_rows, coalesce(n_leagues, 0) AS published_leagues,
    if(runs.published_run IS NULL, 0,
        list_unique([lower(name) FOR name IN published.names] || ['league', 'league_code', 'extracted_at'])
    )::INTEGER AS published_columns
FROM runs
LEFT JOIN runs AS published ON published.run_date = runs.published_run
LEFT JOIN sizes ON sizes.run_date = runs.published_run
