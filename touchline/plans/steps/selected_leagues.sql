-- Each request with every league of raw_matches that it selects.
WITH known AS (SELECT list(DISTINCT league) AS everything FROM raw_matches)
SELECT DISTINCT request_id, team_a, team_b,
    unnest(if(len(selected_leagues) > 0, selected_leagues, (SELECT everything FROM known))) AS league
FROM {input}
