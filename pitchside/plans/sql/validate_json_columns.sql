-- Repaired payloads and their validated form: the text itself when one JSON object, else '{}'.
WITH f AS (
  SELECT replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS local_repaired,
    replace(regexp_replace(regexp_replace(away, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS away_repaired
  FROM match_feed
)
SELECT local_repaired, away_repaired,
  CASE WHEN local_repaired LIKE '{%}' AND coalesce(json_valid(local_repaired), false) THEN local_repaired ELSE '{}' END AS local_valid,
  CASE WHEN away_repaired LIKE '{%}' AND coalesce(json_valid(away_repaired), false) THEN away_repaired ELSE '{}' END AS away_valid
FROM f
