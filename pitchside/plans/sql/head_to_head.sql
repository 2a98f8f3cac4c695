-- Meetings of every unordered pair of distinct named teams.
WITH cm AS ({current_matches}),
p AS (
  SELECT least(team_home, team_away) AS team_a, greatest(team_home, team_away) AS team_b,
    CASE WHEN team_home < team_away THEN gh ELSE ga END AS a, CASE WHEN team_home < team_away THEN ga ELSE gh END AS b
  FROM cm WHERE team_home IS NOT NULL AND team_away IS NOT NULL AND team_home <> team_away
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE a > b) AS team_a_wins,
  count(*) FILTER (WHERE a < b) AS team_b_wins, count(*) FILTER (WHERE a = b) AS draws,
  sum(a)::BIGINT AS team_a_goals, sum(b)::BIGINT AS team_b_goals
FROM p GROUP BY ALL
