-- Records, repeats, distinct matches, problem rows and arrival span per delivered file.
WITH r AS ({feed_reasons}),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (null_season, null_matchday,
        bad_season, missing_kickoff, bad_kickoff, bad_goals, rejected_local, rejected_away) FROM r) GROUP BY ALL),
k AS (SELECT source_file, count(*) AS matches FROM (SELECT DISTINCT source_file, season, competition_day, team_home,
        team_away FROM r) GROUP BY ALL)
SELECT r.source_file, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows, any_value(k.matches) AS matches,
  count(*) FILTER (WHERE null_season OR null_matchday OR bad_season OR missing_kickoff OR bad_kickoff OR bad_goals
                   OR rejected_local OR rejected_away) AS problem_rows,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM r JOIN d USING (source_file) JOIN k USING (source_file) GROUP BY r.source_file
