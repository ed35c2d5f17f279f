-- Each named team of some raw matches, with the group of teams that it is linked with.
WITH RECURSIVE links AS (
    SELECT DISTINCT league, unnest([hometeam, awayteam]) AS team, unnest([awayteam, hometeam]) AS opponent
    FROM {input}
),
reach AS (
    SELECT league, team, team AS reached FROM links WHERE team IS NOT NULL
    UNION
    SELECT reach.league, reach.team, opponent
    FROM reach JOIN links ON links.league = reach.league AND links.team = reached
    WHERE opponent IS NOT NULL
)
SELECT league, team, min(reached) AS group_team, count(DISTINCT reached) AS group_size,
    count(DISTINCT min(reached)) OVER (PARTITION BY league) AS league_groups
FROM reach
GROUP BY league, team
