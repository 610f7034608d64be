"""Names and birthdates of two registers against a comparison of all pairs."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline.plans import quarantine, registers


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_equal_all_pairs(spark, size):
    root = os.path.join(data_root(), size)
    found = registers.rekeyed_players(spark, root).collect()
    people = []
    for table, key, name in (("registrations", "registration_id", "full_name"), ("players", "player_id", "player_name")):
        rows = spark.read.parquet(f"{root}/{table}.parquet").select(key, name, "birthdate").collect()
        people.append([(i, set(registers.pieces_of(n)), born) for i, n, born in rows if n and n.split() and born])
    want = {}
    for i, a, born in people[0]:
        for j, b, other in people[1]:
            if (born.year == other.year) + (born.month == other.month) + (born.day == other.day) >= 2 and len(a & b) >= 0.6 * len(a | b):
                want[i, j] = len(a & b) / len(a | b)
    assert len(found) == len(want) > 0
    assert {tuple(row)[:2]: row["similarity"] for row in found} == pytest.approx(want)


def test_no_register_is_sent_to_all_executors(spark):
    root = os.path.join(data_root(), "sf0.001")
    plan = registers.rekeyed_players(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1
    # Only the table of pieces is, once for each register.
    assert plan.count("BroadcastHashJoin") == 2


def test_pieces_of_names():
    assert registers.pieces_of("  José  DA ") == registers.pieces_of("da José") == [" da", " jo", "da ", "jos", "ose", "se "]
    assert registers.pieces_of("A") == [" a "] and registers.pieces_of(" ́ ") == registers.pieces_of(None) == []


def test_release_from_empty_tables(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    for name in ("players", "player_feed", "transfer_history", "transfer_feed", "player_stats", "stat_feed"):
        spark.read.parquet(f"{root}/{name}.parquet").where(F.lit("player" in name and "stats" not in name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert quarantine.release(spark, str(tmp_path), str(tmp_path / "released")).count() == 0
