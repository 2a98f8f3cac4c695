"""Column names shared by every job."""

# The twelve match columns of a feed record, in feed order.
MATCH_COLUMNS = [
    "season", "competition_day", "date", "time", "team_home", "team_away",
    "goals_home", "goals_away", "local", "away", "players", "events",
]

# A match_feed row: the match columns plus delivery metadata.
FEED_COLUMNS = MATCH_COLUMNS + ["source_file", "received_at"]

# Columns that identify one match across re-sends and corrections.
NATURAL_KEY = ["season", "competition_day", "team_home", "team_away"]

# The statistic names a side's payload may carry, in output order.
STAT_KEYS = [
    "ball_control", "shots", "shots_on_goal", "deflected_shots", "shots_out",
    "offsides", "corners", "saves", "fouls", "yellow_cards", "red_cards",
]

TEAM_STATS_COLUMNS = ["match_id", "team"] + STAT_KEYS

# Column order of the cleaned matches table (extra input columns follow).
MATCHES_COLUMNS = [
    "competition_day", "date", "team_home", "team_away", "goals_home", "goals_away",
    "local", "away", "players", "events", "id", "league", "season_start_year",
    "season_end_year",
]
