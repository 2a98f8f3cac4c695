-- Earliest readable kickoff and row count per season and matchday text.
SELECT season, competition_day,
  min(try_strptime(nullif(regexp_extract(date || ' ' || time,
    '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M')) AS competition_date,
  count(*) AS matches
FROM match_feed GROUP BY ALL
