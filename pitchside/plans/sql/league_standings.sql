-- League table per league season from the current matches.
WITH cm AS ({current_matches}),
sides AS (
  SELECT league, season_start_year, team_home AS team, gh AS gf, ga AS gc FROM cm
  UNION ALL
  SELECT league, season_start_year, team_away, ga, gh FROM cm
), tab AS (
  SELECT league, season_start_year, team, count(*) AS played,
    count(*) FILTER (WHERE gf > gc) AS won, count(*) FILTER (WHERE gf = gc) AS drawn,
    count(*) FILTER (WHERE gf < gc) AS lost, sum(gf)::BIGINT AS goals_for, sum(gc)::BIGINT AS goals_against,
    (sum(gf) - sum(gc))::BIGINT AS goal_diff,
    (3 * count(*) FILTER (WHERE gf > gc) + count(*) FILTER (WHERE gf = gc))::BIGINT AS points
  FROM sides GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league, season_start_year
                       ORDER BY points DESC, goal_diff DESC, goals_for DESC)::INTEGER AS position
FROM tab
