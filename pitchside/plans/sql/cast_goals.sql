-- Both scores of every feed row as integers (integer part of decimal text), unreadable ones null.
SELECT goals_home AS goals_home_text, goals_away AS goals_away_text,
  TRY_CAST(nullif(regexp_extract(goals_home, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER) AS goals_home,
  TRY_CAST(nullif(regexp_extract(goals_away, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER) AS goals_away
FROM match_feed
