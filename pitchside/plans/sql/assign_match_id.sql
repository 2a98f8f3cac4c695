-- Every feed row with its id: content digest and copy number among identical rows.
SELECT season, competition_day, date, time, team_home, team_away, goals_home, goals_away, local, away, players,
  events, source_file, received_at,
  substr(sha256(concat_ws('|',
    coalesce(length(season)::VARCHAR || ':' || season, '-'),
    coalesce(length(competition_day)::VARCHAR || ':' || competition_day, '-'),
    coalesce(length(date)::VARCHAR || ':' || date, '-'),
    coalesce(length(time)::VARCHAR || ':' || time, '-'),
    coalesce(length(team_home)::VARCHAR || ':' || team_home, '-'),
    coalesce(length(team_away)::VARCHAR || ':' || team_away, '-'),
    coalesce(length(goals_home)::VARCHAR || ':' || goals_home, '-'),
    coalesce(length(goals_away)::VARCHAR || ':' || goals_away, '-'),
    coalesce(length(local)::VARCHAR || ':' || local, '-'),
    coalesce(length(away)::VARCHAR || ':' || away, '-'),
    coalesce(length(players)::VARCHAR || ':' || players, '-'),
    coalesce(length(events)::VARCHAR || ':' || events, '-'),
    coalesce(length(source_file)::VARCHAR || ':' || source_file, '-'),
    coalesce(length(epoch_us(received_at)::VARCHAR)::VARCHAR || ':' || epoch_us(received_at)::VARCHAR, '-')
  )), 1, 32) || '-' || (row_number() OVER (
    PARTITION BY season, competition_day, date, time, team_home, team_away, goals_home, goals_away,
                 local, away, players, events, source_file, received_at) - 1)::VARCHAR AS id
FROM match_feed
