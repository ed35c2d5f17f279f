SELECT league, team, group_team, s.* EXCLUDE (league, team, rank),
    row_number() OVER (PARTITION BY league, group_team ORDER BY s.rank) AS rank
FROM {raw_matches | linked_groups} JOIN {raw_matches | staged | sides | standings} AS s USING (league, team)
