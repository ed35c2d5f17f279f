-- The rows of the marts of some sides that break a not-null or range test.
WITH tested AS (SELECT * FROM {input}),
cells AS (
    SELECT 'league_standings' AS model, league, team,
        MAP {'league': league IS NULL, 'team': team IS NULL, 'matches_played': matches_played IS NULL,
            'points': points IS NULL, 'rank': rank IS NULL} AS missing,
        'matches_played' AS ranged, if(matches_played NOT BETWEEN 0 AND 50, matches_played, NULL) AS outlier
    FROM {tested | standings}
    UNION ALL
    SELECT 'team_form', league, team,
        MAP {'team': team IS NULL, 'form_last_5': form_last_5 IS NULL,
            'points_last_5': points_last_5 IS NULL},
        'points_last_5', if(points_last_5 NOT BETWEEN 0 AND 15, points_last_5, NULL)
    FROM {tested | form}
    UNION ALL
    SELECT 'top_scorers', league, team,
        MAP {'league': league IS NULL, 'team': team IS NULL, 'total_goals': total_goals IS NULL,
            'goals_per_match': goals_per_match IS NULL, 'league_rank': league_rank IS NULL},
        'total_goals', if(total_goals < 0, total_goals, NULL)
    FROM {tested | scorers}
)
SELECT model, 'not_null' AS test,
    unnest([cell.key FOR cell IN map_entries(missing) IF cell.value]) AS column_name,
    league, team, NULL::BIGINT AS bad_value
FROM cells
UNION ALL
SELECT model, 'accepted_range', ranged, league, team, outlier FROM cells WHERE outlier IS NOT NULL
