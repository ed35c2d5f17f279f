-- Each venue of a league is treated as a league of its own.
WITH by_venue AS (SELECT * REPLACE ([league, venue] AS league) FROM {raw_matches | staged | sides})
SELECT s.league[1] AS league, s.league[2] AS venue, s.* EXCLUDE (league) FROM {by_venue | standings} AS s
