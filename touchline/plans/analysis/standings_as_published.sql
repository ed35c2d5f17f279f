WITH known AS (
    SELECT * FROM result_feed WHERE greatest(published_at, received_at) <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT * FROM {known | standing_updates | staged | sides | standings}
