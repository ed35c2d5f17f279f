SELECT season, league_code, count(*) FILTER (fate <> 'deleted') AS n_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows, count(*) FILTER (fate = 'deleted') AS deleted_rows,
    max(extracted_at) FILTER (fate <> 'deleted') AS last_extracted_at
FROM (
    SELECT season, league_code, extracted_at,
        if(season = '2425' AND league_code IN (SELECT league_code FROM raw_matches), 'deleted', 'kept')
            AS fate
    FROM match_archive
    UNION ALL
    SELECT '2425', league_code, extracted_at, 'inserted' FROM raw_matches
)
GROUP BY season, league_code
