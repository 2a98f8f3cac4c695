-- Season text split by position at every '-'.
SELECT season, string_split(season, '-')[1] AS league,
  TRY_CAST(string_split(season, '-')[2] AS INTEGER) AS season_start_year,
  TRY_CAST(string_split(season, '-')[3] AS INTEGER) AS season_end_year
FROM match_feed
