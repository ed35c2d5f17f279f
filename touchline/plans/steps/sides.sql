-- The home and the away side of each staged row.
WITH played AS (SELECT * FROM {input}),
both_venues AS (
    SELECT *, 'home' AS venue, home_team AS team, away_team AS opponent,
        home_goals AS goals_for, away_goals AS goals_against,
        if(result = 'H', 1, 0) AS win, if(result = 'D', 1, 0) AS draw, if(result = 'A', 1, 0) AS loss
    FROM played
    UNION ALL
    SELECT *, 'away', away_team, home_team, away_goals, home_goals,
        if(result = 'A', 1, 0), if(result = 'D', 1, 0), if(result = 'H', 1, 0)
    FROM played
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * win + draw AS points,
    CASE WHEN win = 1 THEN 'W' WHEN draw = 1 THEN 'D' ELSE 'L' END AS form_result
FROM both_venues
