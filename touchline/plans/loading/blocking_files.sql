WITH lines AS (
    SELECT * EXCLUDE (data), unnest(data) AS record FROM {league_files | parsed_files} WHERE readable
)
SELECT run_date, file_id, league_code, league, count(*) AS n_rows,
    count(*) FILTER (
        coalesce(record[list_position(header, 'HomeTeam')], '') IN ('', 'NA', 'N/A', 'NULL', 'NaN')
        OR coalesce(record[list_position(header, 'AwayTeam')], '') IN ('', 'NA', 'N/A', 'NULL', 'NaN')
    ) AS null_team_rows
FROM lines
GROUP BY run_date, file_id, league_code, league
HAVING null_team_rows > 0
