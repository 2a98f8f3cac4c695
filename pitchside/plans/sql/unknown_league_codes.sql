-- League codes of current matches missing from the league list.
WITH cm AS ({current_matches})
SELECT league, count(*) AS matches, count(DISTINCT season_start_year) AS seasons, min(kickoff) AS first_kickoff,
  max(kickoff) AS last_kickoff
FROM cm WHERE league IS NOT NULL AND league NOT IN (SELECT code FROM leagues) GROUP BY ALL
