-- Each team's division tier per season against the season before.
WITH cm AS ({current_matches}),
sides AS (
  SELECT league, season_start_year, team_home AS team FROM cm
  UNION ALL SELECT league, season_start_year, team_away FROM cm
), t AS (
  SELECT s.team, s.season_start_year, min(l.tier) AS tier
  FROM sides s LEFT JOIN leagues l ON l.code = s.league
  WHERE s.season_start_year IS NOT NULL GROUP BY ALL
)
SELECT a.team, a.season_start_year, a.tier, b.tier AS previous_tier,
  CASE WHEN a.tier IS NULL OR b.tier IS NULL THEN NULL WHEN a.tier < b.tier THEN 'up'
       WHEN a.tier > b.tier THEN 'down' ELSE 'same' END AS movement
FROM t a LEFT JOIN t b ON b.team IS NOT DISTINCT FROM a.team AND b.season_start_year = a.season_start_year - 1
