-- Feed rows with a problem, one row per row and reason.
WITH r AS ({feed_reasons})
SELECT * EXCLUDE (null_season, null_matchday, bad_season, missing_kickoff, bad_kickoff, bad_goals, rejected_local, rejected_away)
FROM (
  SELECT *, unnest([
    CASE WHEN null_season THEN 'null_season' END, CASE WHEN null_matchday THEN 'null_matchday' END,
    CASE WHEN bad_season THEN 'bad_season' END, CASE WHEN missing_kickoff THEN 'missing_kickoff' END,
    CASE WHEN bad_kickoff THEN 'bad_kickoff' END, CASE WHEN bad_goals THEN 'bad_goals' END,
    CASE WHEN rejected_local THEN 'rejected_local' END, CASE WHEN rejected_away THEN 'rejected_away' END]) AS reason
  FROM r)
WHERE reason IS NOT NULL
