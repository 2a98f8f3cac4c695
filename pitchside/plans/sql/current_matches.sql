-- Building block, not a query: the cleaned latest version of every match.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY season, competition_day, team_home, team_away
    ORDER BY received_at DESC, source_file DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST,
             goals_home DESC NULLS LAST, goals_away DESC NULLS LAST, local DESC NULLS LAST, away DESC NULLS LAST,
             players DESC NULLS LAST, events DESC NULLS LAST) AS rn
  FROM match_feed
), latest AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND season IS NOT NULL AND competition_day IS NOT NULL
), typed AS (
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
    )), 1, 32) || '-0' AS id,
    try_strptime(nullif(regexp_extract(date || ' ' || time,
      '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M') AS own_kickoff,
    coalesce(TRY_CAST(nullif(regexp_extract(goals_home, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER), 0) AS gh,
    coalesce(TRY_CAST(nullif(regexp_extract(goals_away, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER), 0) AS ga,
    string_split(season, '-')[1] AS league,
    TRY_CAST(string_split(season, '-')[2] AS INTEGER) AS season_start_year,
    TRY_CAST(string_split(season, '-')[3] AS INTEGER) AS season_end_year
  FROM latest
)
SELECT t.*, coalesce(t.own_kickoff, d.first_kickoff) AS kickoff
FROM typed t LEFT JOIN (
  SELECT season, competition_day, min(own_kickoff) AS first_kickoff FROM typed GROUP BY ALL
) d USING (season, competition_day)
