-- Mean known statistics of winning, drawing and losing sides per league.
WITH ss AS ({stat_sides})
SELECT league, result, count(*) AS sides, avg(shots) AS mean_shots, avg(shots_on_goal) AS mean_shots_on_goal,
  avg(corners) AS mean_corners, avg(fouls) AS mean_fouls, avg(ball_control) AS mean_ball_control
FROM ss GROUP BY ALL
