-- The latest update of each match in the feed, withdrawals included.
SELECT * FROM {input}
WHERE date_text IS NOT NULL AND hometeam IS NOT NULL AND awayteam IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league, date_text, hometeam, awayteam
    ORDER BY published_at DESC, update_id DESC) = 1
