SELECT league, avg(home_goals) AS home_avg, avg(away_goals) AS away_avg FROM {raw_matches | staged}
GROUP BY league
