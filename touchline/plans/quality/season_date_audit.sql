SELECT league, season, date_season,
    CASE WHEN date_season IS NULL THEN 'undated' WHEN date_season = season THEN 'ok'
        ELSE 'misfiled' END AS status,
    count(*) AS n_rows, min(match_date) AS first_date, max(match_date) AS last_date
FROM (
    SELECT *, strftime(match_date - INTERVAL 7 MONTH, '%y') || strftime(match_date + INTERVAL 5 MONTH, '%y')
        AS date_season
    FROM {match_archive | staged}
)
GROUP BY league, season, date_season
