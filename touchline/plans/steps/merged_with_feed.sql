-- Raw matches after the whole feed has been applied.
SELECT league, date_text, hometeam, awayteam, fthg, ftag, ftr, NULL::BIGINT AS update_id
FROM {input} ANTI JOIN {result_feed | latest_updates} USING (league, date_text, hometeam, awayteam)
UNION ALL
SELECT league, date_text, hometeam, awayteam, fthg, ftag, ftr, update_id FROM {result_feed | standing_updates}
