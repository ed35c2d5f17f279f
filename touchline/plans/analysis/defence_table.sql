SELECT *,
    CASE WHEN matches_played >= 5 THEN
        row_number() OVER (PARTITION BY league, matches_played >= 5
            ORDER BY conceded_per_match, clean_sheets DESC, team)
    END AS defence_rank
FROM (
    SELECT league, team, count(*) AS matches_played, sum(s.goals_against)::BIGINT AS goals_against,
        sum(s.goals_against) / count(*) AS conceded_per_match,
        count(*) FILTER (s.goals_against = 0) AS clean_sheets,
        count(*) FILTER (s.goals_against = 0 AND venue = 'home') AS home_clean_sheets,
        count(*) FILTER (goals_for = 0) AS failed_to_score
    FROM {raw_matches | staged | finished | sides} AS s
    GROUP BY league, team
)
