-- Building block, not a query: every feed row with season and matchday, its id,
-- and both payloads repaired and validated (text or '{}').
WITH keyed AS (
  SELECT * FROM match_feed WHERE season IS NOT NULL AND competition_day IS NOT NULL
), numbered AS (
  SELECT *,
    substr(sha256(concat_ws('|',
      coalesce(length(season)::VARCHAR || ':' || season, '-'),
      coalesce(length(competition_day)::VARCHAR || ':' || competition_day, '-'),
      coalesce(length(date)::VARCHAR || ':' || date, '-'),
      coalesce(length(time)::VARCHAR || ':' || time, '-'),
      coalesce(length(team_home)::VARCHAR || ':' || team_home, '-'),
      coalesce(length(team_away)::VARCHAR || ':' || team_away, '-'),
      coalesce(length(goals_home)::VARCHAR || ':' || goals_home, '-'),
      coalesce(length(goals_away)::VARCHAR || ':' || goals_away, '-'),
      coalesce(length(local)::VARCHAR || ':' || local, '-'),
      coalesce(length(away)::VARCHAR || ':' || away, '-'),
      coalesce(length(players)::VARCHAR || ':' || players, '-'),
      coalesce(length(events)::VARCHAR || ':' || events, '-'),
      coalesce(length(source_file)::VARCHAR || ':' || source_file, '-'),
      coalesce(length(epoch_us(received_at)::VARCHAR)::VARCHAR || ':' || epoch_us(received_at)::VARCHAR, '-')
    )), 1, 32) || '-' || (row_number() OVER (
      PARTITION BY season, competition_day, date, time, team_home, team_away, goals_home, goals_away,
                   local, away, players, events, source_file, received_at) - 1)::VARCHAR AS id
  FROM keyed
), repaired AS (
  SELECT *,
    replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS local_fixed,
    replace(regexp_replace(regexp_replace(away, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS away_fixed
  FROM numbered
)
SELECT *,
  CASE WHEN local_fixed LIKE '{%}' AND json_valid(local_fixed) THEN local_fixed ELSE '{}' END AS local_valid,
  CASE WHEN away_fixed LIKE '{%}' AND json_valid(away_fixed) THEN away_fixed ELSE '{}' END AS away_valid
FROM repaired
