-- Arrival lag after kickoff per league season; records over seven days late.
WITH r AS (
  SELECT string_split(season, '-')[1] AS league, TRY_CAST(string_split(season, '-')[2] AS INTEGER) AS season_start_year,
    epoch_us(received_at) - epoch_us(try_strptime(nullif(regexp_extract(date || ' ' || time,
      '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M')) AS lag
  FROM match_feed
)
SELECT league, season_start_year, count(*) AS rows, count(lag) AS with_kickoff,
  count(*) FILTER (WHERE lag > 7 * 86400000000) AS late, max(lag) / 86400000000.0 AS max_lag_days,
  avg(lag) / 3600000000.0 AS mean_lag_hours
FROM r GROUP BY ALL
