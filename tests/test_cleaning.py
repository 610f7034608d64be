import pytest
from pyspark.sql import functions as F

from touchline.operators import quality
from touchline.plans import cleaning
from tests.helpers import rows_of

JOBS = {
    "ingest_team_feed": cleaning.ingest_team_feed,
    "ingest_player_feed": cleaning.ingest_player_feed,
    "ingest_match_feed": cleaning.ingest_match_feed,
    "ingest_stat_feed": cleaning.ingest_stat_feed,
    "ingest_transfer_feed": cleaning.ingest_transfer_feed,
    "feed_rejects": cleaning.feed_rejects,
    "stat_feed_keep_last": cleaning.stat_feed_keep_last,
    "feed_key_conflicts": cleaning.feed_key_conflicts,
    "upsert_teams": cleaning.upsert_teams,
    "upsert_players": cleaning.upsert_players,
    "upsert_match_results": cleaning.upsert_match_results,
    "upsert_player_stats": cleaning.upsert_player_stats,
    "upsert_transfers": cleaning.upsert_transfers,
    "player_change_history": cleaning.player_change_history,
    "player_changed_columns": cleaning.player_changed_columns,
    "snapshot_changes": cleaning.snapshot_changes,
    "players_absent_from_snapshots": cleaning.players_absent_from_snapshots,
    "transfer_orphans": cleaning.transfer_orphans,
    "stat_orphans": cleaning.stat_orphans,
    "stat_match_orphans": cleaning.stat_match_orphans,
    "squad_sizes": cleaning.squad_sizes,
    "oversized_squads": cleaning.oversized_squads,
    "card_rule_violations": cleaning.card_rule_violations,
    "repair_cards": cleaning.repair_cards,
    "cleaning_log": cleaning.cleaning_log,
    "record_counts": cleaning.record_counts,
    "data_quality_profile": cleaning.data_quality_profile,
}


def test_rejects_are_exactly_the_dropped_lines(spark, sf001):
    rejected = cleaning.feed_rejects(spark, sf001).select("feed", "snapshot_id", "line_no").distinct()
    for spec_job, feed in [(cleaning.ingest_stat_feed, "stat_feed"),
                           (cleaning.ingest_player_feed, "player_feed")]:
        kept = spec_job(spark, sf001).select("snapshot_id", "line_no")
        total = spark.read.parquet(f"{sf001}/{feed}.parquet").count()
        dropped = rejected.filter(F.col("feed") == feed).count()
        assert kept.count() + dropped == total


def test_repair_is_idempotent_and_clean(spark, odd):
    from touchline.operators import quality
    stats = spark.read.parquet(f"{odd}/player_stats.parquet")
    once = quality.repair_cards(stats)
    twice = quality.repair_cards(once)
    assert sorted(rows_of(once)) == sorted(rows_of(twice))
    assert quality.rule_violations(once, quality.card_rules()).count() == 0


def test_upsert_is_idempotent(spark, sf001):
    from touchline.operators import merge
    from touchline.schemas import PLAYERS
    from touchline.sources import feeds
    stored = spark.read.parquet(f"{sf001}/players.parquet")
    inc = feeds.incoming(spark.read.parquet(f"{sf001}/player_feed.parquet"), PLAYERS, 1)
    once = merge.upsert(stored, inc, "player_id")
    twice = merge.upsert(once, inc, "player_id")
    assert sorted(rows_of(once)) == sorted(rows_of(twice))


def test_snapshot_against_itself_has_no_update(spark, sf001):
    from touchline.operators import merge
    stored = spark.read.parquet(f"{sf001}/players.parquet")
    hist = merge.change_history(stored, stored, "player_id", F.current_timestamp())
    assert hist.count() == 0


def test_column_profile_groups_each_column_alone(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "a"), (2, "b")], "x int, y string")
    profile = quality.column_profile(rows, "t")
    assert sorted(rows_of(profile)) == [("t", "x", 4, 1, 2), ("t", "y", 4, 1, 2)]
    assert sorted(rows_of(quality.column_profile(rows.limit(0), "t"))) == [("t", "x", 0, 0, 0), ("t", "y", 0, 0, 0)]
    # An Expand node copies every row once for each column.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
