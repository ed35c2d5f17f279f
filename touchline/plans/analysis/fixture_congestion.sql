WITH games AS {match_archive | staged | finished},
days AS (SELECT DISTINCT league, match_date, unnest([home_team, away_team]) AS team FROM games),
loads AS (
    SELECT [league, team, match_date::VARCHAR] AS outing, (
        SELECT count(*) FROM days AS earlier
        WHERE earlier.league = days.league AND earlier.team = days.team
            AND days.match_date - earlier.match_date BETWEEN 1 AND 14
    )::INTEGER AS n
    FROM days
)
SELECT league, home.n AS home_load, away.n AS away_load, count(*) AS matches,
    count(*) FILTER (result = 'H') AS home_wins,
    count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'A') AS away_wins,
    avg(home_goals + away_goals) AS avg_goals
FROM games
JOIN loads AS home ON home.outing = [league, home_team, match_date::VARCHAR]
JOIN loads AS away ON away.outing = [league, away_team, match_date::VARCHAR]
GROUP BY ALL
