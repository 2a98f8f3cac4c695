-- The ten most one-sided current matches per league, ties at the cut included.
WITH cm AS ({current_matches}),
r AS (
  SELECT league, rank() OVER (PARTITION BY league ORDER BY abs(gh - ga) DESC, gh + ga DESC, kickoff ASC NULLS LAST)::INTEGER AS rank,
    id AS match_id, season_start_year, kickoff, team_home, team_away, gh AS goals_home, ga AS goals_away,
    abs(gh - ga) AS margin
  FROM cm
)
SELECT * FROM r WHERE rank <= 10
