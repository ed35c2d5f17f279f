WITH offers AS (
    SELECT league, date_text, hometeam, awayteam, unnest(['H', 'H', 'A', 'A']) AS ftr,
        unnest([bk1h, bk2h, bk1a, bk2a]) AS odds
    FROM raw_matches
)
SELECT update_id, league, date_text,
    if(ftr = 'H', hometeam, awayteam) AS winner, if(ftr = 'H', awayteam, hometeam) AS loser,
    min(odds) AS winner_odds
FROM {result_feed | standing_updates} JOIN offers USING (league, date_text, hometeam, awayteam, ftr)
WHERE isfinite(odds) AND odds > 1
GROUP BY ALL
HAVING min(odds) >= 5
