WITH spaced AS (
    SELECT *, epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY league
        ORDER BY published_at) AS pause
    FROM (SELECT DISTINCT * FROM result_feed)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600e6) OVER (PARTITION BY league ORDER BY published_at) AS number
    FROM spaced
)
SELECT league, min(published_at) AS session_start, max(published_at) AS session_end,
    count(*) AS updates, count(*) FILTER (withdrawn) AS withdrawals
FROM numbered
GROUP BY league, number
