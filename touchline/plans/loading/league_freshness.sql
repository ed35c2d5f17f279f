WITH runs AS (SELECT run_date, run_passed FROM {league_files | run_checks}),
deliveries AS (
    SELECT league_code, max(run_date) AS last_delivered_run,
        max(run_date) FILTER (run_passed) AS last_valid_run
    FROM {league_files | extracted} JOIN runs USING (run_date)
    GROUP BY league_code
)
SELECT league_code, league, last_delivered_run, last_valid_run,
    CASE
        WHEN last_valid_run IS NULL THEN 'never_published'
        WHEN last_valid_run < (SELECT max(run_date) FROM runs WHERE run_passed) THEN 'dropped'
        WHEN last_valid_run < last_delivered_run THEN 'held_back'
        ELSE 'current'
    END AS status
FROM leagues LEFT JOIN deliveries USING (league_code)
