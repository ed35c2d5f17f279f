SELECT league, home_goals, away_goals, count(*) AS matches,
    count(*) / sum(count(*)) OVER (PARTITION BY league) AS share,
    row_number() OVER commonest AS frequency_rank,
    sum(count(*)) OVER commonest / sum(count(*)) OVER (PARTITION BY league) AS cumulative_share
FROM {match_archive | staged | finished}
GROUP BY league, home_goals, away_goals
WINDOW commonest AS (PARTITION BY league ORDER BY count(*) DESC, home_goals, away_goals)
