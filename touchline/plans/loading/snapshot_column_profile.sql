WITH lines AS {league_files | extracted},
named AS (SELECT run_date, header, fields, unnest(list_distinct(header)) AS column_name FROM lines),
filled AS (
    SELECT run_date, column_name, count(*) AS n_values,
        bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) AS numbers,
        bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) AS integers
    FROM (SELECT run_date, column_name, fields[list_position(header, column_name)] AS text FROM named)
    WHERE text IS NOT NULL
    GROUP BY ALL
),
offered AS (
    SELECT run_date, column_name, count(*) AS n_files
    FROM (SELECT run_date, unnest(list_distinct(header)) AS column_name FROM {league_files | parsed_files}
        WHERE readable)
    GROUP BY ALL
)
SELECT run_date, column_name, lower(column_name) AS stored_name, n_files,
    coalesce(filled.n_values, 0) AS n_values, coalesce(n_rows, 0) - coalesce(filled.n_values, 0) AS n_nulls,
    CASE WHEN NOT numbers THEN 'string' WHEN integers AND n_nulls = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM offered
LEFT JOIN filled USING (run_date, column_name)
LEFT JOIN (SELECT run_date, count(*) AS n_rows FROM lines GROUP BY run_date) USING (run_date)
