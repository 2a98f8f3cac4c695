-- Kickoff of rows with season and matchday, missing ones filled with the matchday's earliest kickoff.
WITH k AS (
  SELECT season, competition_day, team_home, team_away,
    try_strptime(nullif(regexp_extract(date || ' ' || time,
      '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M') AS kickoff
  FROM match_feed WHERE season IS NOT NULL AND competition_day IS NOT NULL
), d AS (SELECT season, competition_day, min(kickoff) AS first_kickoff FROM k GROUP BY ALL)
SELECT k.season, k.competition_day, team_home, team_away, kickoff, coalesce(kickoff, first_kickoff) AS kickoff_filled,
  kickoff IS NULL AND first_kickoff IS NOT NULL AS imputed
FROM k LEFT JOIN d USING (season, competition_day)
