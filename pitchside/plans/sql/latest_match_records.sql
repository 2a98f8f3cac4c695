-- The most recently received version of every match natural key.
SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
  events, source_file, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY season, competition_day, team_home, team_away
    ORDER BY received_at DESC, source_file DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST,
             goals_home DESC NULLS LAST, goals_away DESC NULLS LAST, local DESC NULLS LAST, away DESC NULLS LAST,
             players DESC NULLS LAST, events DESC NULLS LAST) AS rn
  FROM match_feed)
WHERE rn = 1
