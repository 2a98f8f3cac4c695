-- Season texts not of the form league-startYear-endYear, with the first problem found.
SELECT season, problem, rows FROM (
  SELECT season, count(*) AS rows,
    CASE WHEN len(string_split(season, '-')) <> 3 THEN 'token_count'
         WHEN NOT (regexp_full_match(string_split(season, '-')[2], '[0-9]{4}')
                   AND regexp_full_match(string_split(season, '-')[3], '[0-9]{4}')) THEN 'bad_year'
         WHEN string_split(season, '-')[3]::INTEGER <> string_split(season, '-')[2]::INTEGER + 1 THEN 'year_gap'
    END AS problem
  FROM match_feed WHERE season IS NOT NULL GROUP BY season)
WHERE problem IS NOT NULL
