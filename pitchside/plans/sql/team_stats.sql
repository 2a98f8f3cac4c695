-- Each team's statistics in each match: two rows per cleaned match whose home
-- payload has a key; payload keys 'team' and 'match_id' override, the last of
-- repeated keys wins, cards default to '0', shot breakdowns to '0' when shots is known.
WITH cleaned AS (
  {cleaned_sides}
), sides AS (
  SELECT id, 'home' AS side, team_home AS team, local_valid AS payload FROM cleaned
  WHERE local_valid <> '{}' AND json_keys(local_valid::JSON) <> []
  UNION ALL
  SELECT id, 'away', team_away, away_valid FROM cleaned
  WHERE local_valid <> '{}' AND json_keys(local_valid::JSON) <> []
), entries AS (
  SELECT s.id, s.side, e.key, e.id AS ordinal,
    CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END AS v
  FROM sides s, json_each(s.payload::JSON) e
), last_values AS (
  SELECT id, side, key, arg_max(v, ordinal) AS v, true AS present FROM entries GROUP BY id, side, key
), wide AS (
  SELECT s.id, s.side, s.team,
    max(CASE WHEN l.key = 'match_id' THEN 1 END) AS has_match_id,
    max(CASE WHEN l.key = 'match_id' THEN l.v END) AS p_match_id,
    max(CASE WHEN l.key = 'team' THEN 1 END) AS has_team,
    max(CASE WHEN l.key = 'team' THEN l.v END) AS p_team,
    max(CASE WHEN l.key = 'ball_control' THEN l.v END) AS ball_control,
    max(CASE WHEN l.key = 'shots' THEN l.v END) AS shots,
    max(CASE WHEN l.key = 'shots_on_goal' THEN l.v END) AS shots_on_goal,
    max(CASE WHEN l.key = 'deflected_shots' THEN l.v END) AS deflected_shots,
    max(CASE WHEN l.key = 'shots_out' THEN l.v END) AS shots_out,
    max(CASE WHEN l.key = 'offsides' THEN l.v END) AS offsides,
    max(CASE WHEN l.key = 'corners' THEN l.v END) AS corners,
    max(CASE WHEN l.key = 'saves' THEN l.v END) AS saves,
    max(CASE WHEN l.key = 'fouls' THEN l.v END) AS fouls,
    max(CASE WHEN l.key = 'yellow_cards' THEN l.v END) AS yellow_cards,
    max(CASE WHEN l.key = 'red_cards' THEN l.v END) AS red_cards
  FROM sides s LEFT JOIN last_values l ON l.id = s.id AND l.side = s.side
  GROUP BY s.id, s.side, s.team
)
SELECT
  CASE WHEN has_match_id = 1 THEN p_match_id ELSE id END AS match_id,
  CASE WHEN has_team = 1 THEN p_team ELSE team END AS team,
  ball_control, shots,
  coalesce(shots_on_goal, CASE WHEN shots IS NOT NULL THEN '0' END) AS shots_on_goal,
  coalesce(deflected_shots, CASE WHEN shots IS NOT NULL THEN '0' END) AS deflected_shots,
  coalesce(shots_out, CASE WHEN shots IS NOT NULL THEN '0' END) AS shots_out,
  offsides, corners, saves, fouls,
  coalesce(yellow_cards, '0') AS yellow_cards,
  coalesce(red_cards, '0') AS red_cards
FROM wide
