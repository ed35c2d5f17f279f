-- Each team's five latest sides.
SELECT *,
    row_number() OVER (
        PARTITION BY league, team
        ORDER BY match_date DESC NULLS FIRST, match_id, venue, form_result, goals_for NULLS LAST,
            goals_against NULLS LAST
    )::INTEGER AS match_number
FROM {input}
QUALIFY match_number <= 5
