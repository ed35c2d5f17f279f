SELECT league, match_id, column_name, raw_value, count(*) AS n_rows
FROM (
    SELECT league, match_id, unnest(['date_text', 'fthg', 'ftag']) AS column_name,
        unnest([date_text, fthg, ftag]) AS raw_value,
        unnest([match_date IS NULL, home_goals IS NULL, away_goals IS NULL]) AS lost
    FROM {raw_matches | staged}
)
WHERE lost AND raw_value IS NOT NULL
GROUP BY ALL
