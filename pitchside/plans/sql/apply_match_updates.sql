-- Current records with corrections merged by natural key; the newest information wins.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY season, competition_day, team_home, team_away
      ORDER BY received_at DESC, source_file DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST,
               goals_home DESC NULLS LAST, goals_away DESC NULLS LAST, local DESC NULLS LAST, away DESC NULLS LAST,
               players DESC NULLS LAST, events DESC NULLS LAST) AS rn
    FROM match_feed) WHERE rn = 1
), candidates AS (
  SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
    events, received_at, 0 AS is_update, NULL::BIGINT AS update_id, 'upsert' AS op FROM latest
  UNION ALL
  SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
    events, received_at, 1, update_id, lower(trim(op)) FROM match_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, competition_day, team_home, team_away
                               ORDER BY received_at DESC, is_update DESC, update_id DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
  events, received_at AS changed_at, CASE WHEN is_update = 1 THEN 'update' ELSE 'feed' END AS origin
FROM ranked WHERE rn = 1 AND op = 'upsert'
