-- Matches per league, ISO weekday and hour of the (imputed) kickoff.
WITH cm AS ({current_matches})
SELECT league, isodow(kickoff)::INTEGER AS weekday, hour(kickoff)::INTEGER AS hour, count(*) AS matches
FROM cm WHERE kickoff IS NOT NULL GROUP BY ALL
