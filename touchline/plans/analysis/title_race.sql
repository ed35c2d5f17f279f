WITH teams AS (
    SELECT league, team, sum(s.points)::BIGINT AS points,
        2 * (count(*) OVER (PARTITION BY league) - 1) - count(DISTINCT [opponent, venue]) AS matches_left,
        sum(s.points)::BIGINT + 3 * matches_left AS max_points
    FROM {raw_matches | staged | finished | sides} AS s
    GROUP BY league, team
)
SELECT *, max(points) OVER (PARTITION BY league) - points AS points_behind,
    1 + (SELECT count(*) FROM teams AS rival WHERE rival.league = own.league
        AND rival.points > own.max_points) AS best_rank,
    1 + (
        SELECT count(*) FROM teams AS rival
        WHERE rival.league = own.league AND rival.team <> own.team AND rival.max_points >= own.points
    ) AS worst_rank
FROM teams AS own
