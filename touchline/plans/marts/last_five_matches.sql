WITH kept AS {raw_matches | staged | sides | last_five}
SELECT here.league, here.team, here.match_number, here.match_date, here.venue, here.form_result,
    string_agg(older.form_result, '' ORDER BY older.match_number) AS form_from_here,
    sum(older.points)::BIGINT AS points_from_here,
    sum(older.goals_for)::BIGINT AS goals_for_from_here,
    sum(older.goals_against)::BIGINT AS goals_against_from_here,
    sum(older.goal_diff)::BIGINT AS goal_diff_from_here
FROM kept AS here
JOIN kept AS older
    ON older.league = here.league AND older.team IS NOT DISTINCT FROM here.team
        AND older.match_number >= here.match_number
GROUP BY ALL
