-- Each current match from both teams' points of view.
WITH cm AS ({current_matches}),
s AS (
  SELECT id AS match_id, 'home' AS side, league, season_start_year, season_end_year, competition_day, kickoff,
    team_home AS team, team_away AS opponent, gh AS goals_for, ga AS goals_against FROM cm
  UNION ALL
  SELECT id, 'away', league, season_start_year, season_end_year, competition_day, kickoff, team_away, team_home, ga, gh FROM cm
)
SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result,
  CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
FROM s
