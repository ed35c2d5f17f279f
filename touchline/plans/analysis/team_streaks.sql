WITH careers AS (
    SELECT league, team, string_agg(form_result, '' ORDER BY match_date, form_result) AS letters,
        list(match_date ORDER BY match_date) AS dates
    FROM {match_archive | staged | finished | sides}
    GROUP BY league, team
),
measured AS (
    SELECT *, [
        coalesce(list_max([length(run) FOR run IN regexp_extract_all(letters, pattern)]), 0)
        FOR pattern IN ['W+', '[WD]+', 'L+']
    ] AS longest
    FROM careers
),
located AS (SELECT *, if(longest[1] > 0, strpos(letters, repeat('W', longest[1])), NULL) AS start
    FROM measured)
SELECT league, team, length(letters) AS matches, longest[1] AS longest_winning,
    dates[start] AS winning_from, dates[start + longest[1] - 1] AS winning_to,
    longest[2] AS longest_unbeaten, longest[3] AS longest_losing,
    letters[-1] AS current_result, length(letters) - length(rtrim(letters, letters[-1])) AS current_length
FROM located
