WITH updates AS (
    SELECT DISTINCT update_id, league, date_text, hometeam, awayteam, published_at,
        struct_pack(
            withdrawn,
            home_goals := if(withdrawn, NULL, home_goals),
            away_goals := if(withdrawn, NULL, away_goals),
            result := if(withdrawn, NULL, result)
        ) AS state
    FROM {result_feed | staged}
    WHERE date_text IS NOT NULL AND hometeam IS NOT NULL AND awayteam IS NOT NULL
),
changes AS (
    SELECT * FROM updates
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY league, date_text, hometeam, awayteam
        ORDER BY published_at, update_id)
)
SELECT update_id, league, date_text, hometeam, awayteam, (row_number() OVER history)::INTEGER AS version,
    state.withdrawn AS withdrawn, state.home_goals AS home_goals, state.away_goals AS away_goals,
    state.result AS result,
    published_at AS valid_from, lead(published_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY league, date_text, hometeam, awayteam ORDER BY published_at, update_id)
