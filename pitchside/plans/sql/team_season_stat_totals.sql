-- Totals of known statistics per team and league season; unknown cards count 0.
WITH ss AS ({stat_sides})
SELECT league, season_start_year, team, count(*) AS stat_matches, sum(shots)::BIGINT AS shots,
  sum(shots_on_goal)::BIGINT AS shots_on_goal, sum(corners)::BIGINT AS corners, sum(fouls)::BIGINT AS fouls,
  sum(offsides)::BIGINT AS offsides, sum(saves)::BIGINT AS saves,
  sum(coalesce(yellow_cards, 0))::BIGINT AS yellow_cards, sum(coalesce(red_cards, 0))::BIGINT AS red_cards
FROM ss GROUP BY ALL
