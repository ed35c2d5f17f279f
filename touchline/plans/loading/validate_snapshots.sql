SELECT run_date,
    unnest(['row_count', 'has_home_team', 'has_away_team', 'has_date', 'no_null_teams']) AS check_name,
    unnest([row_count, has_home_team, has_away_team, has_date, no_null_teams]) AS passed,
    run_passed
FROM {league_files | run_checks}
