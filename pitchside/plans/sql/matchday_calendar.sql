-- Matches, kickoff span and imputed or unknown kickoffs per matchday.
WITH cm AS ({current_matches})
SELECT league, season_start_year, competition_day, count(*) AS matches, min(kickoff) AS first_kickoff,
  max(kickoff) AS last_kickoff, count(*) FILTER (WHERE own_kickoff IS NULL AND kickoff IS NOT NULL) AS imputed,
  count(*) FILTER (WHERE kickoff IS NULL) AS unknown
FROM cm GROUP BY ALL
