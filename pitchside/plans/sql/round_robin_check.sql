-- Teams, matches, and missing or repeated home-away pairings per league season.
WITH cm AS ({current_matches}),
teams AS (
  SELECT league, season_start_year, count(DISTINCT t) AS teams
  FROM (SELECT league, season_start_year, unnest([team_home, team_away]) AS t FROM cm) GROUP BY ALL
), pairs AS (
  SELECT league, season_start_year, count(*) AS played_pairs, count(*) FILTER (WHERE n > 1) AS repeated
  FROM (SELECT league, season_start_year, team_home, team_away, count(*) AS n FROM cm
        WHERE team_home IS NOT NULL AND team_away IS NOT NULL AND team_home <> team_away GROUP BY ALL)
  GROUP BY ALL
), m AS (SELECT league, season_start_year, count(*) AS matches FROM cm GROUP BY ALL)
SELECT m.league, m.season_start_year, coalesce(t.teams, 0) AS teams, m.matches,
  coalesce(t.teams, 0) * (coalesce(t.teams, 0) - 1) AS expected,
  coalesce(t.teams, 0) * (coalesce(t.teams, 0) - 1) - coalesce(p.played_pairs, 0) AS missing,
  coalesce(p.repeated, 0) AS repeated
FROM m
LEFT JOIN teams t ON t.league IS NOT DISTINCT FROM m.league AND t.season_start_year IS NOT DISTINCT FROM m.season_start_year
LEFT JOIN pairs p ON p.league IS NOT DISTINCT FROM m.league AND p.season_start_year IS NOT DISTINCT FROM m.season_start_year
