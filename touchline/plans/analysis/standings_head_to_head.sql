WITH games AS {raw_matches | staged | finished | sides},
totals AS (SELECT *, count(*) OVER (PARTITION BY league, points) AS level_teams FROM {games | standings}),
mutual AS (
    SELECT own.league, own.team, own.points, own.goal_difference, own.goals_for, own.level_teams,
        sum(if(rival.points = own.points, games.points, 0))::BIGINT AS h2h_points,
        sum(if(rival.points = own.points, games.goal_diff, 0))::BIGINT AS h2h_goal_difference
    FROM games
    JOIN totals AS own ON [own.league, own.team] = [games.league, games.team]
    JOIN totals AS rival ON [rival.league, rival.team] = [games.league, games.opponent]
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY league
        ORDER BY points DESC, h2h_points DESC, h2h_goal_difference DESC, goal_difference DESC, goals_for DESC,
            team
    ) AS rank
FROM mutual
