WITH offers AS (
    SELECT league, season, result, unnest(['bk1', 'bk2']) AS bookmaker,
        unnest([bk1h, bk2h]) AS h, unnest([bk1d, bk2d]) AS d, unnest([bk1a, bk2a]) AS a
    FROM {match_archive | staged | finished}
),
priced AS (
    SELECT *, 1 / h + 1 / d + 1 / a AS book, CASE least(h, d, a) WHEN h THEN 'H' WHEN d THEN 'D'
        ELSE 'A' END AS favourite
    FROM offers
    WHERE h > 1 AND d > 1 AND a > 1 AND isfinite(h) AND isfinite(d) AND isfinite(a)
)
SELECT league, season, bookmaker, count(*) AS matches, avg(book) AS avg_overround,
    avg(
        (1 / h / book - if(result = 'H', 1, 0)) ** 2 + (1 / d / book - if(result = 'D', 1, 0)) ** 2
        + (1 / a / book - if(result = 'A', 1, 0)) ** 2
    ) AS brier,
    count(*) FILTER (result = favourite) AS favourite_wins,
    avg(if(result = favourite, least(h, d, a), 0)) AS favourite_return
FROM priced
GROUP BY ALL
