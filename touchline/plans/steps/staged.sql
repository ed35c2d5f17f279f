-- Raw rows with the staged columns added.
WITH parts AS (
    SELECT *,
        regexp_extract(date_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|19[0-9]{2}|20[0-9]{2})$',
            ['d', 'm', 'y']) AS dmy,
        try_cast(dmy['y'] AS INTEGER) AS written_year
    FROM {input}
)
SELECT * EXCLUDE (dmy, written_year),
    md5(array_to_string(
        [coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [date_text, hometeam, awayteam]], '-'
    )) AS match_id,
    try(make_date(
        written_year + CASE WHEN written_year < 70 THEN 2000 WHEN written_year < 100 THEN 1900 ELSE 0 END,
        try_cast(dmy['m'] AS INTEGER),
        try_cast(dmy['d'] AS INTEGER)
    )) AS match_date,
    hometeam AS home_team,
    awayteam AS away_team,
    round_even(try_cast(regexp_extract(fthg, '^ *(-?[0-9]{1,3}(\.[0-9]+)?) *$', 1) AS DOUBLE), 0)::INTEGER
        AS home_goals,
    round_even(try_cast(regexp_extract(ftag, '^ *(-?[0-9]{1,3}(\.[0-9]+)?) *$', 1) AS DOUBLE), 0)::INTEGER
        AS away_goals,
    ftr AS result
FROM parts
