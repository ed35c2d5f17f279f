SELECT team, count(*) AS matches,
    coalesce(sum(s.goals_for), 0)::BIGINT AS goals_for,
    coalesce(sum(s.goals_against), 0)::BIGINT AS goals_against,
    sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws, count(*) FILTER (form_result = 'L') AS losses,
    coalesce(sum(s.goals_for) FILTER (venue = 'home'), 0)::BIGINT AS home_goals,
    coalesce(sum(s.goals_for) FILTER (venue = 'away'), 0)::BIGINT AS away_goals
FROM {raw_matches | staged | sides} AS s
WHERE team IS NOT NULL
GROUP BY team
