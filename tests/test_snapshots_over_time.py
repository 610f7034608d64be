"""Snapshots withdrawn, lines held for players and profile changes against plain batch computations."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import rows_of
from touchline.operators import merge
from touchline.plans import withdrawal
from touchline.schemas import ENTITIES, PLAYERS, STATS, TRANSFERS
from touchline.sources import feeds
from touchline.sources.keyed_tables import KeyedTable
from touchline.sources.tables import read_table
from touchline.streaming.held import held_for_player_stream


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_withdrawn_snapshot(spark, size, tmp_path):
    root = os.path.join(data_root(), size)
    found = {tuple(row)[:2]: tuple(row)[2:] for row in withdrawal.withdraw(spark, root, 2, str(tmp_path)).collect()}
    folder, want = (tmp_path / "current").read_text(), {}
    for spec in ENTITIES:
        tables = []
        for snapshots in ((1, 2, 3), (1, 3)):
            table = read_table(spark, root, spec.name)
            for s in snapshots:
                table = merge.upsert(table, feeds.incoming(read_table(spark, root, spec.feed), spec, s), spec.key)
            tables.append({row[spec.key]: tuple(row)[1:] for row in table.collect()})
        before, after = tables
        assert {row[spec.key]: tuple(row)[1:] for row in spark.read.parquet(f"{folder}/{spec.name}").collect()} == after
        for key, row in before.items():
            if key not in after:
                want[spec.name, key] = ("removed", None)
            elif after[key] != row:
                want[spec.name, key] = ("restored", [None if v is None else str(v) for v in after[key]])
    assert found == want and len(want) > 10
    assert withdrawal.withdraw(spark, root, 9, str(tmp_path / "none")).count() == 0


def plain_held(spark, root, max_wait=10):
    """What becomes of each held line, decided line by line over all feeds at once."""
    wait, stored = dt.timedelta(days=max_wait), {row[0] for row in read_table(spark, root, "players").select("player_id").collect()}
    arrival, now = {}, max(read_table(spark, root, spec.feed).agg(F.max("snapshot_ts")).first()[0] for spec in (PLAYERS, STATS, TRANSFERS))
    for row in feeds.ingest(read_table(spark, root, PLAYERS.feed), PLAYERS, keep_ts=True).collect():
        arrival[row["player_id"]] = min(arrival.get(row["player_id"], row["snapshot_ts"]), row["snapshot_ts"])
    want = []
    for spec in (STATS, TRANSFERS):
        for row in feeds.ingest(read_table(spark, root, spec.feed), spec, keep_ts=True).collect():
            came, ts = arrival.get(row["player_id"]), row["snapshot_ts"]
            if row["player_id"] not in stored and not (came and came < ts):
                status = "released" if came and came <= ts + wait else "expired" if now > ts + wait else "waiting"
                want.append((spec.feed, row["snapshot_id"], row["line_no"], row["player_id"], status, came if status == "released" else None))
    return sorted(want, key=str)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_held_lines(spark, size, tmp_path):
    root = os.path.join(data_root(), size)
    found = held_for_player_stream(spark, root, work=str(tmp_path / "work"))
    want = plain_held(spark, root)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert {row[4] for row in want} == {"released", "expired", "waiting"}
    assert sorted(map(tuple, held_for_player_stream(spark, root, work=str(tmp_path / "work")).collect()), key=str) == want


def test_held_lines_over_several_runs(spark, tmp_path):
    source, root = os.path.join(data_root(), "sf0.01"), str(tmp_path / "in")
    read_table(spark, source, "players").write.parquet(f"{root}/players.parquet")
    for snapshot_id in (1, 2, 3):
        for spec in (PLAYERS, STATS, TRANSFERS):
            read_table(spark, source, spec.feed).where(F.col("snapshot_id") == snapshot_id).write.mode("append").parquet(f"{root}/{spec.feed}.parquet")
        found = held_for_player_stream(spark, root, work=str(tmp_path / "work"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_held(spark, source)


def test_only_touched_key_ranges_are_rewritten(spark, tmp_path):
    def sent(rows, snapshot_id):
        return rows.withColumn("sent", F.struct(F.lit(snapshot_id).alias("snapshot_id"), F.lit(1).cast("long").alias("line_no")))

    table = KeyedTable(spark, str(tmp_path / "table"), STATS)
    ids = spark.range(1000).select(F.col("id").alias("stat_id"), *[F.lit(1).cast(STATS.schema[c].dataType).alias(c) for c in STATS.value_columns])
    table.create(ids, rows_per_bucket=100)
    first = table.version(0)["buckets"]
    table.upsert(sent(ids.where("stat_id in (5, 7)").withColumn("goals", F.lit(3)), 2), 1)
    table.upsert(sent(ids.where("stat_id in (5, 205)").withColumn("goals", F.lit(2)), 1), 2)
    table.upsert(sent(ids.where("stat_id = 5").withColumn("stat_id", F.lit(5000).cast("long")), 3), 3)
    last = table.version(3)["buckets"]
    assert len(first) == 10 and {bucket for bucket in last if last[bucket] != first.get(bucket)} == {"0", "2", "50"}
    assert {row["stat_id"]: row["goals"] for row in table.rows().where("goals != 1").collect()} == {5: 3, 7: 3, 205: 2}
    assert len(rows_of(table.rows())) == 1001
