-- The league tables of some sides.
SELECT *,
    row_number() OVER (
        PARTITION BY league
        ORDER BY points DESC, goal_difference DESC NULLS FIRST, goals_for DESC NULLS FIRST, team NULLS LAST
    ) AS rank
FROM (
    SELECT league, team, count(*) AS matches_played,
        sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws, sum(loss)::BIGINT AS losses,
        sum(points)::BIGINT AS points, sum(goals_for)::BIGINT AS goals_for,
        sum(goals_against)::BIGINT AS goals_against, sum(goal_diff)::BIGINT AS goal_difference
    FROM {input}
    GROUP BY league, team
)
