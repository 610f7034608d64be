import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.operators import merge, quality
from touchline.plans import league
from touchline.schemas import MATCHES, STATS
from touchline.sources import feeds
from touchline.streaming import jobs
from tests.conftest import data_root
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def _successive(spark, root, spec):
    table = spark.read.parquet(f"{root}/{spec.name}.parquet")
    feed = spark.read.parquet(f"{root}/{spec.feed}.parquet")
    for s in (1, 2, 3):
        table = merge.upsert(table, feeds.incoming(feed, spec, s), spec.key)
    return table


def test_stat_upsert_stream_equals_successive_batches(spark, small):
    got = jobs.stat_feed_upsert_stream(spark, small)
    assert sorted(rows_of(got)) == sorted(rows_of(_successive(spark, small, STATS)))


def test_live_league_table_equals_batch(spark, small):
    got = jobs.live_league_table_stream(spark, small)
    want = league.league_table(_successive(spark, small, MATCHES))
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_card_alerts_equal_batch_rules(spark, small):
    got = jobs.card_violation_alerts_stream(spark, small)
    parsed = feeds.ingest(spark.read.parquet(f"{small}/stat_feed.parquet"), STATS)
    want = quality.rule_violations(parsed, quality.card_rules()).select(*got.columns)
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_late_lines_equal_batch(spark, small):
    got = jobs.late_stat_lines_stream(spark, small)
    matches = spark.read.parquet(f"{small}/match_results.parquet")
    mfeed = spark.read.parquet(f"{small}/match_feed.parquet")
    sfeed = spark.read.parquet(f"{small}/stat_feed.parquet")
    want = []
    for s in (1, 2, 3):
        matches = merge.upsert(matches, feeds.incoming(mfeed, MATCHES, s), "match_id")
        parsed = feeds.ingest(sfeed.filter(F.col("snapshot_id") == s), STATS, keep_ts=True)
        dated = parsed.join(matches.select("match_id", "match_date"), "match_id") \
            .withColumn("lag_days", F.datediff(F.to_date("snapshot_ts"), "match_date"))
        want += rows_of(dated.filter(F.col("lag_days") > 7).select(*got.columns))
    assert sorted(rows_of(got)) == sorted(want)


def test_feed_volume_counts(spark, small):
    got = {(r.feed, r.snapshot_id): (r.lines, r.rejected, r.distinct_keys)
           for r in jobs.feed_volume_by_snapshot_stream(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/stat_feed.parquet")
    parsed = feeds.ingest(raw, STATS)
    for s in (1, 2, 3):
        lines = raw.filter(F.col("snapshot_id") == s).count()
        ok = parsed.filter(F.col("snapshot_id") == s)
        assert got[("stat_feed", s)] == (lines, lines - ok.count(), ok.select("stat_id").distinct().count())
    assert len(got) == 15


def _deliver(spark, source, folder, feeds, snapshots, parts=4):
    """Append lines of the snapshots to the feeds in ``folder``, spread over several files."""
    for feed in feeds:
        (spark.read.parquet(f"{source}/{feed}.parquet").where(F.col("snapshot_id").isin(*snapshots))
         .repartition(parts).write.mode("append").parquet(f"{folder}/{feed}.parquet"))


def _stored(spark, source, folder):
    for name in ("teams", "players", "match_results", "player_stats", "transfer_history"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_upsert_takes_many_files_in_any_order_and_restarts(spark, small, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    _stored(spark, small, folder)
    for snapshots in ([2], [1], [3]):
        _deliver(spark, small, folder, ["stat_feed"], snapshots)
        got = jobs.stat_feed_upsert_stream(spark, folder, work=work)
    assert sorted(rows_of(got)) == sorted(rows_of(_successive(spark, small, STATS)))


def test_feed_without_the_last_snapshot(spark, small, tmp_path):
    folder = str(tmp_path / "in")
    _stored(spark, small, folder)
    _deliver(spark, small, folder, ["team_feed", "player_feed", "stat_feed", "transfer_feed"], [1, 2, 3])
    _deliver(spark, small, folder, ["match_feed"], [1, 2])
    volume = {(r.feed, r.snapshot_id) for r in jobs.feed_volume_by_snapshot_stream(spark, folder).collect()}
    assert len(volume) == 14 and ("match_feed", 3) not in volume
    assert 3 in {r.snapshot_id for r in jobs.late_stat_lines_stream(spark, folder).collect()}


def test_feed_volume_over_several_deliveries(spark, small, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    feeds = ["team_feed", "player_feed", "match_feed", "stat_feed", "transfer_feed"]
    for snapshots in ([1, 2], [2, 3], [1]):
        # Snapshots that come again hold known keys, which count once.
        _deliver(spark, small, folder, feeds, snapshots, parts=2)
        got = jobs.feed_volume_by_snapshot_stream(spark, folder, work=work)
    once = {row[:2]: row for row in rows_of(jobs.feed_volume_by_snapshot_stream(spark, small))}
    times = {1: 2, 2: 2, 3: 1}
    assert {row[:2]: row for row in rows_of(got)} == {
        (feed, s): (feed, s, ts, times[s] * lines, times[s] * rejected, keys) for (feed, s), (_, _, ts, lines, rejected, keys) in once.items()}
    assert len(once) == 15
