-- Statistic names per side: payloads holding them, null values and distinct non-null values.
WITH s AS (
  SELECT 'local' AS side, local AS raw, row_number() OVER () AS rid FROM match_feed
  UNION ALL SELECT 'away', away, row_number() OVER () FROM match_feed
), f AS (
  SELECT side, rid, replace(regexp_replace(regexp_replace(raw, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS fx FROM s
), v AS (
  SELECT side, rid, fx FROM f WHERE fx LIKE '{%}' AND coalesce(json_valid(fx), false)
), e AS (
  SELECT v.side, v.rid, j.key, j.id AS ordinal,
    CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' WHEN j.type = 'NULL' THEN NULL ELSE j.value::VARCHAR END AS val
  FROM v, json_each(v.fx::JSON) j
), last AS (SELECT side, rid, key, arg_max(val, ordinal) AS val FROM e GROUP BY ALL)
SELECT side, key, count(*) AS payloads, count(*) FILTER (WHERE val IS NULL) AS null_values,
  count(DISTINCT val) AS distinct_values
FROM last GROUP BY ALL
