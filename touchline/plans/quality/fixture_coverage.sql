WITH pairings AS (
    SELECT season, league, hometeam, awayteam, count(*) AS n FROM match_archive WHERE hometeam <> awayteam
    GROUP BY ALL
)
SELECT p.season, p.league,
    list_unique(list(p.hometeam) || list(p.awayteam))::BIGINT AS teams,
    teams * (teams - 1) AS expected_pairings,
    count(*) AS listed_pairings,
    expected_pairings - listed_pairings AS missing_pairings,
    count(*) FILTER (p.n > 1) AS repeated_pairings,
    count(*) FILTER (back.n IS NULL) AS one_way_pairings,
    missing_pairings = 0 AND repeated_pairings = 0 AS complete
FROM pairings AS p
LEFT JOIN pairings AS back
    ON back.season = p.season AND back.league = p.league AND back.hometeam = p.awayteam
        AND back.awayteam = p.hometeam
GROUP BY p.season, p.league
