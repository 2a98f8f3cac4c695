-- Frequency and share of each final score per league.
WITH cm AS ({current_matches}),
c AS (SELECT league, gh AS goals_home, ga AS goals_away, count(*) AS matches FROM cm GROUP BY ALL)
SELECT *, matches / sum(matches) OVER (PARTITION BY league) AS share FROM c
