-- The wanted downloads, each with its header, its data lines as lists of fields, and whether it is readable.
WITH wanted AS (
    SELECT file_id, run_date, league_code, league,
        strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
        [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '\r?\n')
            IF line <> ''] AS lines
    FROM {input} JOIN leagues USING (league_code)
    WHERE season = strftime(run_date - INTERVAL 7 MONTH, '%y') || strftime(run_date + INTERVAL 5 MONTH, '%y')
),
split AS (
    SELECT *,
        [
            [
                if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)
            ]
            FOR line IN lines
        ] AS records
    FROM wanted
)
SELECT file_id, run_date, league_code, league, extracted_at, records[1] AS header, records[2:] AS data,
    coalesce(
        list_max([len(record) FOR record IN records]) = len(records[1])
        AND list_bool_and([regexp_full_match(line, '[^"]*("[^"]*"[^"]*)*') FOR line IN lines]),
        false
    ) AS readable
FROM split
