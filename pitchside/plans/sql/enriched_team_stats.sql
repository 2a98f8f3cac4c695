-- Team statistics of current matches with league, season, kickoff, side, score and result.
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
  SELECT id, 'home' AS side, team_home AS team, lv AS payload, league, season_start_year, kickoff, gh AS goals_for, ga AS goals_against
  FROM valid WHERE lv <> '{}' AND json_keys(lv::JSON) <> []
  UNION ALL
  SELECT id, 'away', team_away, av, league, season_start_year, kickoff, ga, gh FROM valid WHERE lv <> '{}' AND json_keys(lv::JSON) <> []
), entries AS (
  SELECT s.id, s.side, e.key, e.id AS ordinal,
    CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL ELSE e.value::VARCHAR END AS v
  FROM sides s, json_each(s.payload::JSON) e
), lv AS (SELECT id, side, key, arg_max(v, ordinal) AS v FROM entries GROUP BY ALL),
wide AS (
  SELECT s.id, s.side, s.team, s.league, s.season_start_year, s.kickoff, s.goals_for, s.goals_against,
    max(CASE WHEN l.key = 'match_id' THEN 1 END) AS has_match_id, max(CASE WHEN l.key = 'match_id' THEN l.v END) AS p_match_id,
    max(CASE WHEN l.key = 'team' THEN 1 END) AS has_team, max(CASE WHEN l.key = 'team' THEN l.v END) AS p_team,
    max(CASE WHEN l.key = 'ball_control' THEN l.v END) AS ball_control, max(CASE WHEN l.key = 'shots' THEN l.v END) AS shots,
    max(CASE WHEN l.key = 'shots_on_goal' THEN l.v END) AS shots_on_goal,
    max(CASE WHEN l.key = 'deflected_shots' THEN l.v END) AS deflected_shots,
    max(CASE WHEN l.key = 'shots_out' THEN l.v END) AS shots_out, max(CASE WHEN l.key = 'offsides' THEN l.v END) AS offsides,
    max(CASE WHEN l.key = 'corners' THEN l.v END) AS corners, max(CASE WHEN l.key = 'saves' THEN l.v END) AS saves,
    max(CASE WHEN l.key = 'fouls' THEN l.v END) AS fouls, max(CASE WHEN l.key = 'yellow_cards' THEN l.v END) AS yellow_cards,
    max(CASE WHEN l.key = 'red_cards' THEN l.v END) AS red_cards
  FROM sides s LEFT JOIN lv l ON l.id = s.id AND l.side = s.side
  GROUP BY s.id, s.side, s.team, s.league, s.season_start_year, s.kickoff, s.goals_for, s.goals_against
)
SELECT CASE WHEN has_match_id = 1 THEN p_match_id ELSE id END AS match_id, side,
  CASE WHEN has_team = 1 THEN p_team ELSE team END AS team, ball_control, shots,
  coalesce(shots_on_goal, CASE WHEN shots IS NOT NULL THEN '0' END) AS shots_on_goal,
  coalesce(deflected_shots, CASE WHEN shots IS NOT NULL THEN '0' END) AS deflected_shots,
  coalesce(shots_out, CASE WHEN shots IS NOT NULL THEN '0' END) AS shots_out,
  offsides, corners, saves, fouls, coalesce(yellow_cards, '0') AS yellow_cards, coalesce(red_cards, '0') AS red_cards,
  league, season_start_year, kickoff, goals_for, goals_against,
  CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END AS result
FROM wide
