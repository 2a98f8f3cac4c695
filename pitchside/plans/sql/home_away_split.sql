-- Home and away games, points and goals per team and league season.
WITH cm AS ({current_matches}),
s AS (
  SELECT league, season_start_year, team_home AS team, 'home' AS side, gh AS gf, ga AS gc FROM cm
  UNION ALL SELECT league, season_start_year, team_away, 'away', ga, gh FROM cm
), p AS (SELECT *, CASE WHEN gf > gc THEN 3 WHEN gf = gc THEN 1 ELSE 0 END AS pts FROM s)
SELECT league, season_start_year, team,
  count(*) FILTER (WHERE side = 'home') AS home_played,
  coalesce(sum(pts) FILTER (WHERE side = 'home'), 0)::BIGINT AS home_points,
  coalesce(sum(gf) FILTER (WHERE side = 'home'), 0)::BIGINT AS home_goals_for,
  coalesce(sum(gc) FILTER (WHERE side = 'home'), 0)::BIGINT AS home_goals_against,
  count(*) FILTER (WHERE side = 'away') AS away_played,
  coalesce(sum(pts) FILTER (WHERE side = 'away'), 0)::BIGINT AS away_points,
  coalesce(sum(gf) FILTER (WHERE side = 'away'), 0)::BIGINT AS away_goals_for,
  coalesce(sum(gc) FILTER (WHERE side = 'away'), 0)::BIGINT AS away_goals_against
FROM p GROUP BY ALL
