WITH priced AS (
    SELECT *, [
        offer FOR offer IN [[bk1h, bk1d, bk1a], [bk2h, bk2d, bk2a]]
        IF len([price FOR price IN offer IF isfinite(price) AND price > 1]) = 3
    ][1] AS odds
    FROM {raw_matches | staged | finished | sides}
)
SELECT league, team, count(*) AS matches, sum(priced.points)::BIGINT AS points,
    sum((3 / odds[if(venue = 'home', 1, 3)] + 1 / odds[2]) / (1 / odds[1] + 1 / odds[2] + 1 / odds[3]))
        AS expected_points,
    sum(priced.points) / expected_points AS luck_ratio
FROM priced
WHERE odds IS NOT NULL
GROUP BY league, team
