-- The data lines of the readable downloads, as raw matches.
WITH lines AS (SELECT * EXCLUDE (data), unnest(data) AS record FROM {input | parsed_files} WHERE readable)
SELECT run_date, league_code, league, extracted_at, header,
    [if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field) FOR field IN record] AS fields,
    fields[list_position(header, 'Date')] AS date_text,
    fields[list_position(header, 'HomeTeam')] AS hometeam,
    fields[list_position(header, 'AwayTeam')] AS awayteam,
    fields[list_position(header, 'FTHG')] AS fthg,
    fields[list_position(header, 'FTAG')] AS ftag,
    fields[list_position(header, 'FTR')] AS ftr
FROM lines
