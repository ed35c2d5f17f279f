SELECT league, published_day, count(*) AS updates, sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (delay > 3600) AS late_updates, avg(delay) AS avg_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (
    SELECT update_id, league, (published_at AT TIME ZONE 'UTC')::DATE AS published_day,
        greatest(epoch_us(received_at) - epoch_us(published_at), 0) / 1e6 AS delay, count(*) AS copies
    FROM result_feed
    GROUP BY ALL
)
GROUP BY league, published_day
