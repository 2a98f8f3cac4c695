-- Rows, distinct rows and rows per problem reason for every season text.
WITH r AS ({feed_reasons}),
d AS (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (null_season, null_matchday, bad_season,
        missing_kickoff, bad_kickoff, bad_goals, rejected_local, rejected_away) FROM r) GROUP BY ALL)
SELECT r.season, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
  count(*) FILTER (WHERE null_season) AS null_season, count(*) FILTER (WHERE null_matchday) AS null_matchday,
  count(*) FILTER (WHERE bad_season) AS bad_season, count(*) FILTER (WHERE missing_kickoff) AS missing_kickoff,
  count(*) FILTER (WHERE bad_kickoff) AS bad_kickoff, count(*) FILTER (WHERE bad_goals) AS bad_goals,
  count(*) FILTER (WHERE rejected_local) AS rejected_local, count(*) FILTER (WHERE rejected_away) AS rejected_away
FROM r LEFT JOIN d ON d.season IS NOT DISTINCT FROM r.season GROUP BY r.season
