"""A small hand-checked scenario: stored tables plus one snapshot of all five feeds.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from touchline.schemas import MATCHES, PLAYERS, STATS, TEAMS, TRANSFERS

SNAPSHOT_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

TEAMS_ROWS = [(1, "Alpha", "France"), (2, "Beta", "Italy"), (3, "Gamma", "Spain"),
              (4, "Gamma", "England"), (5, "Idle", "Spain")]
STORED_PLAYERS = [(10, 1, "Ana", "1998-06-15", 100), (20, 2, "Bo", "2000-01-05", 200),
                  (30, 3, "Cy", "1994-07-01", 300), (40, 4, "Di", "2004-02-29", None),
                  (50, 3, "Ed", "1990-01-01", 500)]
INCOMING_PLAYERS = [(10, 1, "Ana", "1998-06-15", 100), (20, 2, "Bo", "2000-01-05", 250),
                    (30, 3, "Cy", "1994-07-01", 300), (40, 4, "Di", "2004-02-29", None),
                    (60, 1, "Flo", "1997-03-03", 600)]
INCOMING_MATCHES = [(1, 1, 2, 2, 0), (2, 2, 1, 0, 0), (3, 3, 1, 0, 1), (4, 4, 3, 1, 0),
                    (5, 3, 2, 3, 0), (6, 2, 4, None, None)]
INCOMING_STATS = [(1, 10, 1, 3, 0, 0, 0, 90), (2, 10, 2, 0, 1, 2, 0, 90), (3, 10, 3, 0, 0, 3, 0, 90),
                  (4, 10, 4, 0, 0, 0, 0, 31), (5, 20, 1, 2, 2, 2, 2, 120), (6, 20, 2, 1, 0, 0, 1, 180),
                  (7, 30, 3, 0, 0, 1, 0, 45), (8, 99, 1, 5, 0, 0, 0, 90), (9, 60, 1, 1, 0, 0, 0, 10)]
INCOMING_TRANSFERS = [(1, 30, 2, 1, "2019-07-01", 500), (2, 30, 3, 1, "2017-07-01", 100),
                      (3, 10, None, 2, "2018-01-15", 500), (4, 99, 1, 2, "2020-01-01", 900)]


def _s(v):
    return None if v is None else str(v)


def _feed_rows(rows_text):
    return [(1, i + 1, SNAPSHOT_TS, *r) for i, r in enumerate(rows_text)]


def write_scenario(spark, root: str) -> str:
    """Write stored tables and feeds of the scenario as Parquet below ``root``."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("errorifexists").parquet(
            os.path.join(root, f"{name}.parquet"))

    d = dt.date.fromisoformat
    teams = [(t, n, None, None, None, None, None, c) for t, n, c in TEAMS_ROWS]
    save("teams", teams, TEAMS.schema)
    players = [(p, t, n, None, d(b), None, None, None if v is None else Decimal(v))
               for p, t, n, b, v in STORED_PLAYERS]
    save("players", players, PLAYERS.schema)
    save("match_results", [], MATCHES.schema)
    save("player_stats", [], STATS.schema)
    save("transfer_history", [], TRANSFERS.schema)

    save("team_feed", _feed_rows([(str(t), n, None, None, None, None, None, c) for t, n, c in TEAMS_ROWS]),
         TEAMS.feed_schema)
    save("player_feed", _feed_rows([(str(p), str(t), n, None, b, None, None, _s(v))
                                    for p, t, n, b, v in INCOMING_PLAYERS]), PLAYERS.feed_schema)
    save("match_feed", _feed_rows([(str(m), None, str(h), str(a), _s(hs), _s(as_), None, None)
                                   for m, h, a, hs, as_ in INCOMING_MATCHES]), MATCHES.feed_schema)
    save("stat_feed", _feed_rows([tuple(_s(x) for x in r) for r in INCOMING_STATS]), STATS.feed_schema)
    save("transfer_feed", _feed_rows([(str(t), str(p), _s(f), str(to), dd, str(fee), None)
                                      for t, p, f, to, dd, fee in INCOMING_TRANSFERS]),
         TRANSFERS.feed_schema)
    return root
