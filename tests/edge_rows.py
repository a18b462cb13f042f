"""Small hand-made fights and roster rows covering window and band edges.

All rows are invented for the tests; times are epoch milliseconds, used both as
end times and (as instants) as arrival times.
"""

from __future__ import annotations

import datetime as dt

from arenaflow.schemas import CHARACTER_SCHEMA, LANDED_FIGHT_SCHEMA


def _ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


# uuid, p1, p2, c1, c2, rate1, rate2, time ms
EDGE_FIGHTS = [
    ("a", 1, 3, 1, 2, 0.25, 0.75, 0),          # window start
    ("b", 1, 10, 2, 2, 1.75, 0.25, 4999),      # same character twice; numeric sort
    ("c", 1, 3, 1, 3, 1.0, 1.0, 4999),         # repeated opponent
    ("d", 1, 4, 3, 1, 0.5, 1.5, 5000),         # window boundary
    ("e", 2, -3, 1, 99, 1.5, 0.5, 9999),       # negative odd id; unknown character
    ("f", 2, 2, 2, 1, 1.625, 0.375, 20000),    # self-match after an empty window
    ("f", 2, 2, 2, 1, 1.625, 0.375, 20000),    # exact duplicate
]

EDGE_CHARACTERS = [(1, 10, "Ash"), (2, 20, "Birch"), (3, 30, "O'Cedar"), (4, 40, "Dogwood")]


def edge_fights(spark):
    rows = [
        (u, p1, p2, c1, c2, None, None, r1, r2, t, f"file-{t}", _ts(t))
        for (u, p1, p2, c1, c2, r1, r2, t) in EDGE_FIGHTS
    ]
    return spark.createDataFrame(rows, LANDED_FIGHT_SCHEMA)


def edge_characters(spark):
    return spark.createDataFrame(EDGE_CHARACTERS, CHARACTER_SCHEMA)
