SELECT league, quantile_cont(points, 0.25) AS q25, quantile_cont(points, 0.75) AS q75
FROM {raw_matches | staged | sides | standings}
GROUP BY league
