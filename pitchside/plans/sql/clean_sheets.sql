-- Matches without conceding and without scoring per team and league season.
WITH cm AS ({current_matches}),
sides AS (
  SELECT league, season_start_year, team_home AS team, gh AS gf, ga AS gc FROM cm
  UNION ALL SELECT league, season_start_year, team_away, ga, gh FROM cm
)
SELECT league, season_start_year, team, count(*) AS played, count(*) FILTER (WHERE gc = 0) AS clean_sheets,
  count(*) FILTER (WHERE gf = 0) AS failed_to_score
FROM sides GROUP BY ALL
