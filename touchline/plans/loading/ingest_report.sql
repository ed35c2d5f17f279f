WITH expected AS (
    SELECT league_code, league, unnest((SELECT list(DISTINCT run_date) FROM league_files)) AS run_date
    FROM leagues
),
counted AS (
    SELECT run_date, league_code, league, count(file_id) AS n_files,
        count(*) FILTER (NOT readable) AS n_unreadable,
        coalesce(sum(len(data)) FILTER (readable), 0)::BIGINT AS n_rows
    FROM expected LEFT JOIN {league_files | parsed_files} USING (run_date, league_code, league)
    GROUP BY ALL
)
SELECT run_date, league_code, league,
    CASE n_files WHEN 0 THEN 'missing' WHEN n_unreadable THEN 'failed' ELSE 'loaded' END AS status,
    n_files, n_unreadable, n_rows, (sum(n_rows) OVER (PARTITION BY run_date))::BIGINT AS run_rows
FROM counted
