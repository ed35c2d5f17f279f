WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM {league_files | run_checks}
    WHERE run_passed
    QUALIFY previous_run IS NOT NULL
),
listed AS (
    SELECT run_date AS source_run, struct_pack(league_code, date_text, hometeam, awayteam) AS fixture,
        count(*) AS n,
        list_sort(list(DISTINCT struct_pack(home_goals, away_goals, result))) AS scores
    FROM {league_files | extracted | staged}
    GROUP BY ALL
),
compared AS (
    SELECT run_date, previous_run, fixture, coalesce(old.n, 0) AS rows_before,
        coalesce(new.n, 0) AS rows_after,
        CASE
            WHEN old.n IS NULL THEN 'added'
            WHEN new.n IS NULL THEN 'removed'
            WHEN old.scores IS DISTINCT FROM new.scores THEN 'corrected'
            WHEN old.n <> new.n THEN 'recounted'
        END AS change_type
    FROM (SELECT * FROM steps JOIN listed ON source_run = previous_run) AS old
    FULL JOIN (SELECT * FROM steps JOIN listed ON source_run = run_date) AS new
        USING (run_date, previous_run, fixture)
)
SELECT run_date, previous_run, unnest(fixture), change_type, rows_before, rows_after
FROM compared
WHERE change_type IS NOT NULL
