SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, count(*) AS meetings,
    count(*) FILTER (result = if(home_team < away_team, 'H', 'A')) AS a_wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = if(home_team < away_team, 'A', 'H')) AS b_wins,
    sum(if(home_team < away_team, home_goals, away_goals))::BIGINT AS a_goals,
    sum(if(home_team < away_team, away_goals, home_goals))::BIGINT AS b_goals,
    count(DISTINCT league) AS leagues, min(match_date) AS first_met, max(match_date) AS last_met
FROM {match_archive | staged | finished}
GROUP BY ALL
