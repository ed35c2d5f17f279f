WITH spells AS (
    SELECT country, team, season, tier, avg(points) AS ppm
    FROM {match_archive | staged | finished | sides} JOIN leagues USING (league_code)
    WHERE country IS NOT NULL AND tier IS NOT NULL
    GROUP BY country, team, season, tier
    QUALIFY row_number() OVER (PARTITION BY country, team, season ORDER BY count(*) DESC, tier) = 1
)
SELECT country, team, old.season AS from_season, new.season AS to_season, old.tier AS from_tier,
    new.tier AS to_tier,
    if(new.tier < old.tier, 'promoted', 'relegated') AS move, old.ppm AS ppm_before, new.ppm AS ppm_after
FROM spells AS old JOIN spells AS new USING (country, team)
WHERE right(old.season, 2) = left(new.season, 2) AND old.tier <> new.tier
