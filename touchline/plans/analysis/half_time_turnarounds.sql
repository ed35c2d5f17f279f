SELECT league, team, count(*) AS matches, count(*) FILTER (margin > 0) AS led,
    count(*) FILTER (margin < 0) AS trailed,
    count(*) FILTER (margin < 0 AND win = 1) AS comeback_wins,
    sum(if(margin < 0, points, 0))::BIGINT AS points_gained,
    sum(if(margin > 0, 3 - points, 0))::BIGINT AS points_dropped
FROM (
    SELECT *, if(venue = 'home', hthg - htag, htag - hthg) AS margin
    FROM {raw_matches | staged | finished | sides}
    WHERE hthg BETWEEN 0 AND home_goals AND htag BETWEEN 0 AND away_goals
)
GROUP BY league, team
