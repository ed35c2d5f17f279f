SELECT match_id, league, match_date, venue, team, opponent, goals_for, goals_against, goal_diff,
    win, draw, loss, points, form_result
FROM {raw_matches | staged | sides}
