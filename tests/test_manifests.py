"""Snapshots that arrive file by file.  All lines and manifests are made up."""

import json
import os

import pytest

from tests.conftest import data_root
from touchline.schemas import ENTITIES
from touchline.streaming.manifests import refresh_by_manifest, unfinished_files

TEAM = "TeamID,TeamName,Country\n"
PLAYER = "PlayerID,Name,TeamID\n"


@pytest.fixture
def inbox(tmp_path):
    for spec in ENTITIES:
        (tmp_path / "files" / spec.feed).mkdir(parents=True)
    (tmp_path / "manifests").mkdir()
    return tmp_path


def send(inbox, feed, name, text):
    (inbox / "files" / feed / name).write_text(text)


def announce(inbox, name, snapshot_id, files):
    manifest = {"snapshot_id": snapshot_id, "snapshot_ts": f"2025-01-0{snapshot_id}T00:00:00Z",
                "files": [{"feed": feed, "name": file, "lines": lines} for feed, file, lines in files]}
    (inbox / "manifests" / name).write_text(json.dumps(manifest))


def test_only_whole_snapshots_are_applied(spark, inbox):
    root, work = os.path.join(data_root(), "sf0.001"), str(inbox / "work")
    announce(inbox, "1.json", 1, [("team_feed", "a.csv", 2), ("team_feed", "b.csv", 1), ("player_feed", "a.csv", 1)])
    announce(inbox, "2.json", 2, [("player_feed", "later.csv", 2), ("stat_feed", "none.csv", 0)])
    send(inbox, "player_feed", "later.csv", PLAYER + '-1,"An\nna",-7\n-2,Bo,-7\n')
    send(inbox, "stat_feed", "none.csv", "StatID\n")
    send(inbox, "team_feed", "a.csv", TEAM + "-7,Old,A\n-8,Other,B\n")
    send(inbox, "player_feed", "a.csv", PLAYER)

    def applied():
        return {tuple(row)[:2]: tuple(row)[2:6] for row in refresh_by_manifest(spark, str(inbox), root, work).collect()}

    found = applied()
    assert len(found) == 10 and not any(row[0] for row in found.values())
    assert found[1, "teams"][1] == 2 and found[2, "players"][1] == 2
    send(inbox, "team_feed", "b.csv", TEAM + "-7,New,A\n")
    assert not any(row[0] for row in applied().values())
    assert [tuple(row) for row in unfinished_files(spark, str(inbox), work).collect()] == [(1, "player_feed", "a.csv", 1, 0)]

    announce(inbox, "1b.json", 1, [("team_feed", "a.csv", 2), ("team_feed", "b.csv", 1), ("player_feed", "again.csv", 1)])
    send(inbox, "player_feed", "again.csv", PLAYER + "-1,Ana,-8\n")
    found = applied()
    assert found[1, "teams"] == (True, 3, 2, 0) and found[1, "players"] == (True, 1, 1, 0)
    assert found[2, "players"] == (True, 2, 1, 1) and found[2, "player_stats"] == (True, 0, 0, 0)
    assert applied() == found

    announce(inbox, "0.json", 0, [("team_feed", "a.csv", 2)])
    with pytest.raises(ValueError, match="arrived after snapshot 2 was applied"):
        applied()
