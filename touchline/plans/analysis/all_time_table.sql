WITH seasonal AS (SELECT * REPLACE ([league, season] AS league)
    FROM {match_archive | staged | finished | sides}),
careers AS (
    SELECT s.league[1] AS league, team, count(*) AS seasons, count(*) FILTER (rank = 1) AS titles,
        count(*) FILTER (rank <= 4) AS top_four, min(rank) AS best_rank,
        sum(matches_played)::BIGINT AS matches_played,
        sum(points)::BIGINT AS points, sum(goal_difference)::BIGINT AS goal_difference,
        sum(goals_for)::BIGINT AS goals_for
    FROM {seasonal | standings} AS s
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY league
    ORDER BY points DESC, goal_difference DESC, goals_for DESC, team) AS all_time_rank
FROM careers
