-- Payload quoting repaired in three ordered passes.
SELECT local, away,
  replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS local_repaired,
  replace(regexp_replace(regexp_replace(away, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS away_repaired
FROM match_feed
