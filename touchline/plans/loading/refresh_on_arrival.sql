WITH published AS {league_files | newest_valid_snapshot}
SELECT (SELECT max(run_date) FROM published) AS run_date, * FROM {published | staged | sides | form}
