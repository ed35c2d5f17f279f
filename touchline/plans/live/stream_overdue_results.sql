SELECT DISTINCT update_id, league, date_text, hometeam, awayteam, published_at AS listed_at
FROM result_feed AS listing
WHERE NOT withdrawn AND ftr IS NULL AND date_text IS NOT NULL AND hometeam IS NOT NULL
    AND awayteam IS NOT NULL
    AND published_at + INTERVAL 120 HOUR < (SELECT max(published_at) FROM result_feed)
    AND NOT EXISTS (
        FROM result_feed AS answer
        WHERE (answer.withdrawn OR answer.ftr IS NOT NULL)
            AND answer.league = listing.league AND answer.date_text = listing.date_text
            AND answer.hometeam = listing.hometeam AND answer.awayteam = listing.awayteam
            AND answer.published_at BETWEEN listing.published_at AND listing.published_at + INTERVAL 120 HOUR
    )
