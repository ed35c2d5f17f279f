SELECT *, CASE WHEN points >= q75 THEN 'top' WHEN points <= q25 THEN 'bottom' ELSE 'middle' END AS band
FROM (
    SELECT league, team, points,
        quantile_cont(points, 0.25) OVER (PARTITION BY league) AS q25,
        quantile_cont(points, 0.75) OVER (PARTITION BY league) AS q75
    FROM {raw_matches | staged | sides | standings}
    WHERE league <> 'Championship'
)
