-- Distinct feed rows with their number of copies.
SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
  events, source_file, received_at, count(*) AS copies
FROM match_feed GROUP BY ALL
