SELECT
    CASE grouping(country, m.league, season)
        WHEN 0 THEN 'league_season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' WHEN 6 THEN 'season' ELSE 'all'
    END AS level,
    country, m.league, season, count(*) AS matches,
    list_unique(list(DISTINCT home_team) || list(DISTINCT away_team))::BIGINT AS teams,
    avg(home_goals + away_goals) AS avg_goals,
    100 * count(*) FILTER (result = 'H') / count(*) AS home_win_pct,
    100 * count(*) FILTER (result = 'D') / count(*) AS draw_pct,
    100 * count(*) FILTER (result = 'A') / count(*) AS away_win_pct
FROM {match_archive | staged | finished} AS m LEFT JOIN leagues USING (league_code)
GROUP BY GROUPING SETS ((country, m.league, season), (country, m.league), (country), (season), ())
HAVING count(*) > 0
