-- Building block, not a query: stat sides of current matches with known statistic values.
WITH cm AS ({current_matches}),
fixed AS (
  SELECT *, replace(regexp_replace(regexp_replace(local, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS lf,
    replace(regexp_replace(regexp_replace(away, '([\s{:,])''', '\1"', 'g'), '''([\s}:,])', '"\1', 'g'), 'u''', '"') AS af
  FROM cm
), valid AS (
  SELECT *, CASE WHEN lf LIKE '{%}' AND json_valid(lf) THEN lf ELSE '{}' END AS lv,
    CASE WHEN af LIKE '{%}' AND json_valid(af) THEN af ELSE '{}' END AS av
  FROM fixed
), sides AS (
  SELECT id, 'home' AS side, league, season_start_year, team_home AS team, gh AS goals, ga AS conceded, lv AS payload
  FROM valid WHERE lv <> '{}' AND json_keys(lv::JSON) <> []
  UNION ALL
  SELECT id, 'away', league, season_start_year, team_away, ga, gh, av FROM valid WHERE lv <> '{}' AND json_keys(lv::JSON) <> []
), entries AS (
  SELECT s.id, s.side, e.key, e.id AS ordinal,
    CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END AS v
  FROM sides s, json_each(s.payload::JSON) e
), last_values AS (SELECT id, side, key, arg_max(v, ordinal) AS v FROM entries GROUP BY ALL),
known AS (
  SELECT id, side, key,
    CASE WHEN key = 'ball_control' THEN TRY_CAST(nullif(regexp_extract(v, '^\s*([0-9]+)%?\s*$', 1), '') AS DOUBLE)
         ELSE TRY_CAST(nullif(regexp_extract(v, '^\s*([0-9]+)\s*$', 1), '') AS DOUBLE) END AS x
  FROM last_values
)
SELECT s.id, s.side, s.league, s.season_start_year, s.team, s.goals, s.conceded,
  CASE WHEN s.goals > s.conceded THEN 'W' WHEN s.goals = s.conceded THEN 'D' ELSE 'L' END AS result,
  max(x) FILTER (WHERE key = 'shots') AS shots, max(x) FILTER (WHERE key = 'shots_on_goal') AS shots_on_goal,
  max(x) FILTER (WHERE key = 'corners') AS corners, max(x) FILTER (WHERE key = 'fouls') AS fouls,
  max(x) FILTER (WHERE key = 'offsides') AS offsides, max(x) FILTER (WHERE key = 'saves') AS saves,
  max(x) FILTER (WHERE key = 'yellow_cards') AS yellow_cards, max(x) FILTER (WHERE key = 'red_cards') AS red_cards,
  max(x) FILTER (WHERE key = 'ball_control') AS ball_control
FROM sides s LEFT JOIN known k ON k.id = s.id AND k.side = s.side
GROUP BY s.id, s.side, s.league, s.season_start_year, s.team, s.goals, s.conceded
