WITH games AS {raw_matches | staged | finished | sides},
rated AS (
    SELECT league, team, points, (
        SELECT avg(other.points) FROM games AS other
        WHERE other.league = games.league AND other.team = games.opponent AND other.opponent <> games.team
    ) AS strength
    FROM games
)
SELECT league, team, count(*) AS matches_played, avg(points) AS points_per_match,
    count(strength) AS rated_matches, avg(strength) AS opponent_strength
FROM rated
GROUP BY league, team
