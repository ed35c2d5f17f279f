SELECT run_date, league_code, league, date_text, hometeam, awayteam, fthg, ftag, ftr,
    (list_count(fields) - list_count([date_text, hometeam, awayteam, fthg, ftag, ftr]))::INTEGER
        AS other_values,
    extracted_at
FROM {league_files | extracted}
