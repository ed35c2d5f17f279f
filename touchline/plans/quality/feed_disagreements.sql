WITH compared AS (
    SELECT update_id, league, date_text, hometeam, awayteam, fed.home_goals, fed.away_goals, fed.result,
        withdrawn, count(listed.match_id) AS snapshot_rows,
        bool_or(
            listed.home_goals IS DISTINCT FROM fed.home_goals
            OR listed.away_goals IS DISTINCT FROM fed.away_goals
            OR listed.result IS DISTINCT FROM fed.result
        ) AS any_differs,
        count(listed.home_goals) + count(listed.away_goals) + count(listed.result) AS known_parts
    FROM {result_feed | latest_updates | staged} AS fed
    LEFT JOIN {raw_matches | staged} AS listed USING (league, date_text, hometeam, awayteam)
    GROUP BY ALL
)
SELECT * EXCLUDE (withdrawn, any_differs, known_parts),
    CASE
        WHEN withdrawn THEN 'withdrawn'
        WHEN snapshot_rows = 0 THEN 'missing'
        WHEN known_parts = 0 THEN 'unscored'
        ELSE 'differs'
    END AS finding
FROM compared
WHERE if(withdrawn, snapshot_rows > 0, snapshot_rows = 0 OR any_differs)
