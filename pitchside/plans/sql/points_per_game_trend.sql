-- Points per game per team and league season with the change from the season before.
WITH cm AS ({current_matches}),
sides AS (
  SELECT league, season_start_year, team_home AS team, gh AS gf, ga AS gc FROM cm
  UNION ALL SELECT league, season_start_year, team_away, ga, gh FROM cm
), ppg AS (
  SELECT league, season_start_year, team,
    sum(CASE WHEN gf > gc THEN 3 WHEN gf = gc THEN 1 ELSE 0 END) / count(*) AS ppg
  FROM sides WHERE season_start_year IS NOT NULL GROUP BY ALL
)
SELECT a.league, a.season_start_year, a.team, a.ppg, b.ppg AS previous_ppg, a.ppg - b.ppg AS change
FROM ppg a LEFT JOIN ppg b ON b.league IS NOT DISTINCT FROM a.league AND b.team IS NOT DISTINCT FROM a.team
  AND b.season_start_year = a.season_start_year - 1
