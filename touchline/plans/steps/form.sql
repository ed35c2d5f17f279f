-- The ranked form of the teams that have five latest sides.
SELECT *,
    row_number() OVER (
        PARTITION BY league ORDER BY points_last_5 DESC, goal_diff_last_5 DESC NULLS FIRST, team NULLS LAST
    ) AS form_rank
FROM (
    SELECT league, team, string_agg(form_result, '' ORDER BY match_number) AS form_last_5,
        sum(points)::BIGINT AS points_last_5, sum(goals_for)::BIGINT AS goals_for_last_5,
        sum(goals_against)::BIGINT AS goals_against_last_5, sum(goal_diff)::BIGINT AS goal_diff_last_5,
        round(100 * sum(points) / 15, 1) AS form_percentage
    FROM {input | last_five}
    GROUP BY league, team
    HAVING count(*) = 5
)
