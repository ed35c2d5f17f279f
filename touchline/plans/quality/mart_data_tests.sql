WITH staging AS {raw_matches | staged},
declared AS (
    SELECT model, test, unnest(columns) AS column_name
    FROM (VALUES
        ('stg_matches', 'not_null', ['match_id']),
        ('stg_matches', 'unique', ['match_id']),
        ('league_standings', 'not_null', ['league', 'team', 'matches_played', 'points', 'rank']),
        ('league_standings', 'unique_combination', ['league,rank']),
        ('league_standings', 'accepted_range', ['matches_played']),
        ('team_form', 'not_null', ['team', 'form_last_5', 'points_last_5']),
        ('team_form', 'accepted_range', ['points_last_5']),
        ('top_scorers', 'not_null', ['league', 'team', 'total_goals', 'goals_per_match', 'league_rank']),
        ('top_scorers', 'accepted_range', ['total_goals'])
    ) AS tests (model, test, columns)
),
offences AS (
    SELECT model, test, column_name FROM {staging | sides | broken_mart_rows}
    UNION ALL
    SELECT 'stg_matches', 'not_null', 'match_id' FROM staging WHERE match_id IS NULL
    UNION ALL
    SELECT 'stg_matches', 'unique', 'match_id' FROM staging GROUP BY match_id HAVING count(match_id) > 1
    UNION ALL
    SELECT 'league_standings', 'unique_combination', 'league,rank'
    FROM {staging | sides | standings} GROUP BY league, rank HAVING count(*) > 1
)
SELECT model, test, column_name, count(offences.test) AS failures, count(offences.test) = 0 AS passed
FROM declared LEFT JOIN offences USING (model, test, column_name)
GROUP BY model, test, column_name
