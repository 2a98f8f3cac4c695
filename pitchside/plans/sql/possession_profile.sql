-- Mean, lowest and highest known ball control per team and league season.
WITH ss AS ({stat_sides})
SELECT league, season_start_year, team, count(*) AS matches, avg(ball_control) AS mean_ball_control,
  min(ball_control) AS min_ball_control, max(ball_control) AS max_ball_control
FROM ss WHERE ball_control IS NOT NULL GROUP BY ALL
