-- Fouls and cards per team and league season with cards per match.
WITH ss AS ({stat_sides}),
a AS (
  SELECT league, season_start_year, team, count(*) AS matches, sum(coalesce(fouls, 0))::BIGINT AS fouls,
    sum(coalesce(yellow_cards, 0))::BIGINT AS yellow_cards, sum(coalesce(red_cards, 0))::BIGINT AS red_cards
  FROM ss GROUP BY ALL
)
SELECT *, (yellow_cards + red_cards) / matches AS cards_per_match FROM a
