-- Matches, goals, teams, matches with home statistics and kickoff span per league season.
WITH cm AS ({current_matches}),
stats AS (
  SELECT id, CASE WHEN local_valid <> '{}' AND json_keys(local_valid::JSON) <> [] THEN 1 ELSE 0 END AS has_stats
  FROM (SELECT id, CASE WHEN lf LIKE '{%}' AND json_valid(lf) THEN lf ELSE '{}' END AS local_valid FROM (
    SELECT id, replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS lf
    FROM cm))
), teams AS (
  SELECT league, season_start_year, count(DISTINCT t) AS teams
  FROM (SELECT league, season_start_year, unnest([team_home, team_away]) AS t FROM cm) GROUP BY ALL
)
SELECT cm.league, cm.season_start_year, count(*) AS matches, sum(gh + ga)::BIGINT AS total_goals,
  sum(gh + ga) / count(*) AS mean_goals, sum(has_stats)::BIGINT AS with_stats, any_value(teams.teams) AS teams,
  min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff
FROM cm JOIN stats USING (id)
LEFT JOIN teams ON teams.league IS NOT DISTINCT FROM cm.league AND teams.season_start_year IS NOT DISTINCT FROM cm.season_start_year
GROUP BY cm.league, cm.season_start_year
