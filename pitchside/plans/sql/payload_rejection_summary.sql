-- Payloads per side that are missing, rejected, accepted empty or accepted with keys.
WITH s AS (
  SELECT 'local' AS side, local AS raw FROM match_feed UNION ALL SELECT 'away', away FROM match_feed
), f AS (
  SELECT side, raw, replace(regexp_replace(regexp_replace(raw, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS fx FROM s
)
SELECT side, CASE WHEN raw IS NULL THEN 'missing'
                  WHEN NOT (fx LIKE '{%}' AND coalesce(json_valid(fx), false)) THEN 'rejected'
                  WHEN json_keys(fx::JSON) = [] THEN 'empty' ELSE 'accepted' END AS outcome,
  count(*) AS rows
FROM f GROUP BY ALL
