WITH games AS {match_archive | staged | finished | sides},
earlier AS (
    SELECT days.*, games.match_date AS played_on, form_result, points, goals_for, goals_against,
        row_number() OVER (
            PARTITION BY days.league, days.team, days.match_date
            ORDER BY games.match_date DESC, points DESC, goals_for DESC, goals_against DESC
        ) AS back
    FROM (SELECT DISTINCT league, team, match_date FROM games) AS days
    LEFT JOIN games ON games.league = days.league AND games.team = days.team
        AND games.match_date < days.match_date
    QUALIFY back <= 5
)
SELECT league, team, match_date, count(played_on)::INTEGER AS prior_matches,
    coalesce(string_agg(form_result, '' ORDER BY back), '') AS form_before,
    coalesce(sum(points), 0)::BIGINT AS points_before,
    coalesce(sum(goals_for), 0)::BIGINT AS goals_for_before,
    coalesce(sum(goals_against), 0)::BIGINT AS goals_against_before,
    (match_date - max(played_on))::INTEGER AS rest_days
FROM earlier
GROUP BY league, team, match_date
