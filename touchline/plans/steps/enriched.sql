-- Staged rows as the dashboard reads them.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN date_text LIKE '%/69' THEN (match_date - INTERVAL 100 YEAR)::DATE
            ELSE match_date END AS match_date
    )
    FROM {input}
)
SELECT *,
    home_goals + away_goals AS total_goals,
    coalesce(strftime(match_date, '%Y-%m'), 'NaT') AS month,
    coalesce(date_trunc('week', match_date)::DATE || '/' || (date_trunc('week', match_date)::DATE + 6), 'NaT')
        AS week,
    strftime(match_date - INTERVAL 7 MONTH, '%y') || strftime(match_date + INTERVAL 5 MONTH, '%y') AS season
FROM dated
