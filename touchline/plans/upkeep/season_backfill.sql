-- Each season of a league is treated as a league of its own.
WITH seasonal AS (SELECT * REPLACE ([season, league] AS league) FROM {match_archive | staged | sides})
SELECT s.league[1] AS season, s.league[2] AS league, s.* EXCLUDE (league), league_rank, form_last_5
FROM {seasonal | standings} AS s
JOIN {seasonal | scorers} AS g ON g.league = s.league AND g.team IS NOT DISTINCT FROM s.team
LEFT JOIN {seasonal | form} AS f ON f.league = s.league AND f.team IS NOT DISTINCT FROM s.team
