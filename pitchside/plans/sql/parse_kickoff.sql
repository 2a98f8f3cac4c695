-- Kickoff of every feed row: 'date time' read as day.month.year hour:minute, later text ignored.
SELECT date, time,
  try_strptime(nullif(regexp_extract(date || ' ' || time,
    '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M') AS kickoff
FROM match_feed
