-- Home win, draw and away win shares and mean goals per league season.
WITH cm AS ({current_matches})
SELECT league, season_start_year, count(*) AS matches, count(*) FILTER (WHERE gh > ga) AS home_wins,
  count(*) FILTER (WHERE gh = ga) AS draws, count(*) FILTER (WHERE gh < ga) AS away_wins,
  count(*) FILTER (WHERE gh > ga) / count(*) AS home_win_share, avg(gh) AS mean_home_goals, avg(ga) AS mean_away_goals
FROM cm GROUP BY ALL
