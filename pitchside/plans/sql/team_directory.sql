-- Every named team per league with match count and season and kickoff spans.
WITH cm AS ({current_matches}),
t AS (SELECT DISTINCT id, league, season_start_year, kickoff, unnest([team_home, team_away]) AS team FROM cm)
SELECT league, team, count(*) AS matches, min(season_start_year) AS first_season, max(season_start_year) AS last_season,
  min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff
FROM t WHERE team IS NOT NULL GROUP BY ALL
