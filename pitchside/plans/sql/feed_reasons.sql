-- Building block, not a query: every feed row with one flag per problem reason.
WITH f AS (
  SELECT *,
    replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS lf,
    replace(regexp_replace(regexp_replace(away, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS af
  FROM match_feed
)
SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
  events, source_file, received_at,
  season IS NULL AS null_season,
  competition_day IS NULL AS null_matchday,
  season IS NOT NULL AND (TRY_CAST(string_split(season, '-')[2] AS INTEGER) IS NULL
                          OR TRY_CAST(string_split(season, '-')[3] AS INTEGER) IS NULL) AS bad_season,
  date IS NULL OR time IS NULL AS missing_kickoff,
  date IS NOT NULL AND time IS NOT NULL AND try_strptime(nullif(regexp_extract(date || ' ' || time,
    '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}'), ''), '%d.%m.%Y %H:%M') IS NULL AS bad_kickoff,
  (goals_home IS NOT NULL AND TRY_CAST(nullif(regexp_extract(goals_home, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER) IS NULL)
  OR (goals_away IS NOT NULL AND TRY_CAST(nullif(regexp_extract(goals_away, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER) IS NULL) AS bad_goals,
  local IS NOT NULL AND NOT (lf LIKE '{%}' AND coalesce(json_valid(lf), false)) AS rejected_local,
  away IS NOT NULL AND NOT (af LIKE '{%}' AND coalesce(json_valid(af), false)) AS rejected_away
FROM f
