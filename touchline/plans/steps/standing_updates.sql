-- The results that stand at the end of the feed.
SELECT * FROM {input | latest_updates} WHERE NOT withdrawn
