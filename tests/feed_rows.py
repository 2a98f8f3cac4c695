"""Small hand-made feed rows for tests. All names and values are made up."""

from datetime import datetime

from pitchside.schema import FEED_COLUMNS

FEED_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS[:-1]) + ", received_at timestamp"

FULL_HOME = (
    "{u'ball_control': u'61%', u'shots': u'12', u'shots_on_goal': u'6', u'deflected_shots': u'2', "
    "u'shots_out': u'4', u'offsides': u'1', u'corners': u'7', u'saves': u'0', u'fouls': u'9', "
    "u'yellow_cards': u'2', u'red_cards': u'1'}"
)

# The nine-row edge-case feed: bad scores, missing times, hyphenated leagues,
# impossible dates, payload overrides and JSON with null values.
EDGE_ROWS = [
    ("liga-2016-2017", "1", "26.08.2016", "20:30", "A", "B", "3", "1", FULL_HOME,
     "{u'shots': u'4', u'shots_on_goal': u'1'}", "[u'P1']", None),
    ("liga-2016-2017", "1", "27.08.2016", None, "C", "D", "-", None, "{'corners': '5'}", None, None, None),
    ("liga-2016-2017", "1", "28.08.2016", "15:30", "E", "F", "2.0", "2", None, "{u'shots': u'9'}", None, None),
    ("liga-2016-2017", "2", None, None, "G", "H", "1", "0", "{u'shots': None}", "{}", None, None),
    ("liga-2016-2017", None, "10.09.2016", "15:30", "I", "J", "1", "1", "{u'shots': u'5'}", "{u'shots': u'6'}", None, None),
    ("premier-liga-2016-2017", "1", "1.8.2016", "9:05", "K", "L", "0", "0",
     "{u'team': u'Passau', u'shots': 7, u'xg': u'1.2'}", "{u'shots': u'3', u'coach': u\"O'Neil\"}", None, None),
    ("liga-2016-2017", "3", None, None, "M", "N", "0", "1", None, None, None, None),
    ("liga-2016-2017", "3", "17.09.2016", "15:30", "O", "P", "4", "0", None, None, None, None),
    ("cup", "1", "31.02.2017", "18:00", "Q", "R", "1", "2", "{u'shots': u'', u'red_cards': u''}",
     '{"fouls": "8", "yellow_cards": null}', None, None),
]


def feed_frame(spark, rows, received=datetime(2017, 1, 1, 12, 0), source="test.csv"):
    full = [tuple(r) + (source, received) for r in rows]
    return spark.createDataFrame(full, FEED_SCHEMA)
