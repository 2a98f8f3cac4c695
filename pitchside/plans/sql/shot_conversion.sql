-- Goals per shot and share of shots on target per team and league season.
WITH ss AS ({stat_sides}),
a AS (
  SELECT league, season_start_year, team, count(*) AS matches, sum(goals)::BIGINT AS goals, sum(shots)::BIGINT AS shots,
    sum(coalesce(shots_on_goal, 0))::BIGINT AS shots_on_goal
  FROM ss WHERE shots IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN shots <> 0 THEN goals / shots END AS conversion,
  CASE WHEN shots <> 0 THEN shots_on_goal / shots END AS on_target_share
FROM a
