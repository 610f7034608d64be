"""Streaming jobs over the snapshot feeds.

Each job takes the folder holding the stored tables and feeds, takes in every feed file that is
there, and returns its result table.  A scheduler calls it again with the same ``work`` folder when
more has arrived; then only new files are read.  Without ``work`` a fresh folder below the shared
checkpoint root is used.  The result depends on the lines and not on how they were spread over
files or when these came.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import quality
from touchline.plans import analytics, league, refresh
from touchline.plans.profile import PROFILE_COLUMNS, player_profile
from touchline.schemas import ENTITIES, MATCHES, PLAYERS, STATS, EntitySpec
from touchline.session import concurrently, new_run_dir
from touchline.sources import feeds as feedlib
from touchline.sources import sinks
from touchline.sources.keyed_tables import KeyedTable
from touchline.sources.tables import read_table
from touchline.streaming.snapshots import arrived, stream_feed

HISTORY_COLUMNS = ["snapshot_id", "player_id", "team_id", "player_name", "position", "birthdate",
                   "nationality", "contract_until", "market_value", "operation", "change_time"]


def refresh_stream(spark: SparkSession, root: str, work: str | None = None,
                   complete: set[int] | None = None) -> DataFrame:
    """Apply each complete snapshot of the five feeds as a full refresh, in order.

    A snapshot is complete once all files that are there have been read and every feed holds it; a
    caller who knows that more files are on their way names the ``complete`` ones.  A larger snapshot
    waits for a smaller one that has begun to arrive.  Lines that arrive for a snapshot after it was
    applied, or for one smaller than the last applied, cannot count any more and are an error; where
    snapshots come in pieces, ``manifests.refresh_by_manifest`` knows when they are whole.  Returns the
    accumulated player change history, one row per (snapshot_id, player_id).
    """
    store, _ = _refreshed(spark, root, work or new_run_dir(spark, "refresh_stream"), complete)
    return refresh.history(spark, store.root).select(*HISTORY_COLUMNS)


def _refreshed(spark: SparkSession, root: str, work: str, complete: set[int] | None) -> tuple[refresh.Store, dict[str, DataFrame]]:
    """The store with every complete snapshot applied, and all lines that arrived."""
    store = refresh.Store(f"{work}/store")
    lines = arrived(spark, root, list(ENTITIES), work)
    ids = reduce(DataFrame.union, [rows.select("snapshot_id", F.lit(feed).alias("feed")) for feed, rows in lines.items()])
    held = {row["snapshot_id"]: row for row in
            ids.groupBy("snapshot_id").agg(F.count_distinct("feed").alias("feeds"), F.count(F.lit(1)).alias("lines")).collect()}
    applied = store.published(spark)
    for sid, attempt in sorted(applied.items()):
        late = held[sid]["lines"] - spark.read.schema("lines long").parquet(f"{attempt}/_applied").first()["lines"]
        if late:
            raise ValueError(f"{late} lines of snapshot {sid} arrived after it was applied")
    for sid in sorted(set(held) - set(applied)):
        if held[sid]["feeds"] < len(ENTITIES) or (complete is not None and sid not in complete):
            break
        if applied and sid < max(applied):
            raise ValueError(f"snapshot {sid} arrived after snapshot {max(applied)} was applied")
        state = refresh.state_before(spark, store, root, sid)
        attempt = applied[sid] = store.new_attempt(sid)
        outputs = refresh.apply_snapshot(spark, state, lines, sid, attempt)
        spark.createDataFrame([(held[sid]["lines"],)], "lines long").coalesce(1).write.parquet(f"{attempt}/_applied")
        refresh.publish(spark, store, sid, attempt, outputs)
    return store, lines


def player_profile_changes_stream(spark: SparkSession, root: str, work: str | None = None,
                                  complete: set[int] | None = None) -> DataFrame:
    """The rows of the player profile that each snapshot added or changed, applied as in ``refresh_stream``.

    Overwriting the profile of the stored tables with these rows, snapshot by snapshot, gives every
    profile that was published.  ``change`` is "inserted" or "updated"; players never leave.
    """
    store, lines = _refreshed(spark, root, work or new_run_dir(spark, "profile_changes"), complete)
    applied = sorted(store.published(spark).items())
    stored = {spec.name: read_table(spark, root, spec.name) for spec in ENTITIES}
    as_of = F.to_date(feedlib.snapshot_time(lines[PLAYERS.feed], applied[0][0])) if applied else F.lit(None).cast("date")
    before = player_profile(stored["players"], stored["player_stats"], stored["transfer_history"], stored["teams"], as_of)
    rows = F.struct(*PROFILE_COLUMNS)
    changes = before.where(F.lit(False)).select(F.lit(0).alias("snapshot_id"), F.lit("").alias("change"), *PROFILE_COLUMNS)
    for sid, attempt in applied:
        now = spark.read.schema(before.schema).parquet(f"{attempt}/final_view")
        old = before.select("player_id", rows.alias("_old"))
        changed = now.join(old, "player_id", "left").where(~F.col("_old").eqNullSafe(rows))
        changes = changes.union(changed.select(F.lit(sid), F.when(F.col("_old").isNull(), "inserted").otherwise("updated"), *PROFILE_COLUMNS))
        before = now
    return changes


def merged_table(spark: SparkSession, root: str, spec: EntitySpec, work: str) -> KeyedTable:
    """The stored table with the last line of the latest snapshot for every key that a line names.

    Each call reads new files only and rewrites only the key ranges that they touch.
    """
    table = KeyedTable(spark, f"{work}/{spec.name}", spec)
    if not table.versions():
        table.create(read_table(spark, root, spec.name))

    def merge(batch: DataFrame, number: int) -> None:
        if number + 1 not in table.versions():
            parsed = feedlib.ingest(batch, spec).select(F.struct("snapshot_id", "line_no").alias("sent"), *spec.columns)
            table.upsert(feedlib.keep_last(parsed, spec.key, order="sent", partition=()), number + 1)

    (stream_feed(spark, root, spec).writeStream.foreachBatch(merge).option("checkpointLocation", f"{work}/checkpoints/{spec.feed}")
     .trigger(availableNow=True).start().awaitTermination())
    return table


def stat_feed_upsert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stored stats merged with every stat snapshot, last line and latest snapshot winning."""
    return merged_table(spark, root, STATS, work or new_run_dir(spark, "stat_feed_upsert_stream")).rows()


def live_league_table_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Season standings kept current as match snapshots arrive (corrections retract old results)."""
    return league.league_table(merged_table(spark, root, MATCHES, work or new_run_dir(spark, "live_league_table_stream")).rows())


def running_top_scorers_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The top-scorer list over players and stats merged with every snapshot."""
    work = work or new_run_dir(spark, "running_top_scorers_stream")
    return analytics.top_scorers(*(merged_table(spark, root, spec, work).rows() for spec in (STATS, PLAYERS)))


def card_violation_alerts_stream(spark: SparkSession, root: str, trigger: dict | None = None,
                                 work: str | None = None) -> DataFrame:
    """An alert per parsed appearance line and broken card rule, written as lines arrive.

    Stateless: parsing and rule checks are narrow operators on the stream,
    and the Parquet file sink with its checkpoint writes each alert once,
    also across restarts.
    """
    work = work or new_run_dir(spark, "card_violation_alerts_stream")
    parsed = feedlib.ingest(stream_feed(spark, root, STATS), STATS)
    alerts = quality.rule_violations(parsed, quality.card_rules()).select(
        "snapshot_id", "line_no", "stat_id", "player_id", "yellow_cards", "red_cards", "reason")
    query = (alerts.writeStream.format("parquet").option("path", f"{work}/alerts")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{work}/alerts")


def late_stat_lines_stream(spark: SparkSession, root: str, grace_days: int = 7, work: str | None = None) -> DataFrame:
    """Appearance lines that arrive more than ``grace_days`` after their match, in a table of their own.

    A line's match date is that of the match's version in force at the line's snapshot: the last line
    of the latest match snapshot up to it, or else the stored row.
    """
    work = work or new_run_dir(spark, "late_stat_lines_stream")
    lines = arrived(spark, root, [MATCHES, STATS], work)
    sent = feedlib.keep_last(feedlib.ingest(lines[MATCHES.feed], MATCHES), MATCHES.key)
    stored = read_table(spark, root, MATCHES.name).select("match_id", "match_date", F.lit(None).cast("int").alias("since"))
    versions = sent.select("match_id", "match_date", F.col("snapshot_id").alias("since")).union(stored)
    until = F.lead("since").over(Window.partitionBy("match_id").orderBy(F.col("since").asc_nulls_first()))
    dated = feedlib.ingest(lines[STATS.feed], STATS, keep_ts=True).join(versions.withColumn("until", until), "match_id")
    in_force = ((F.col("since").isNull() | (F.col("since") <= F.col("snapshot_id")))
                & (F.col("until").isNull() | (F.col("until") > F.col("snapshot_id"))))
    late = (dated.where(in_force)
            .withColumn("lag_days", F.datediff(F.to_date("snapshot_ts"), F.col("match_date")).cast("int"))
            .where(F.col("lag_days") > grace_days)
            .select("snapshot_id", "line_no", "stat_id", "match_id", "match_date", "lag_days"))
    folder = new_run_dir(spark, "late_stat_lines")
    late.write.parquet(folder)
    return spark.read.schema(late.schema).parquet(folder)


def _counted(spark: SparkSession, root: str, spec: EntitySpec, work: str) -> DataFrame:
    """Counts of one feed's lines by snapshot, from what each batch of new files added.

    A batch compares its keys with those that earlier batches met in the same snapshots.  It counts
    with its marker, so one that stopped half-way leaves no trace.
    """
    totals = "snapshot_id int, snapshot_ts timestamp, lines long, parsed long, distinct_keys long"
    keys = "snapshot_id int, key long, parsed long, known boolean"

    def counted(name: str, schema: str) -> DataFrame:
        markers = [f"{work}/batches/{number}" for number in sinks.list_dir(spark, f"{work}/batches")]
        folders = [f"{sinks.read_marker(spark, marker)}/{name}" for marker in markers]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def count(batch: DataFrame, number: int) -> None:
        if sinks.read_marker(spark, f"{work}/batches/{number}") is not None:
            return
        folder = f"{work}/counts/{uuid.uuid4().hex}"
        lines = batch.groupBy("snapshot_id").agg(F.max("snapshot_ts").alias("snapshot_ts"), F.count(F.lit(1)).alias("lines"))
        known = counted("keys", keys).where(~F.col("known")).select("snapshot_id", "key", F.lit(True).alias("known"))
        (feedlib.ingest(batch, spec).groupBy("snapshot_id", F.col(spec.key).alias("key")).agg(F.count(F.lit(1)).alias("parsed"))
         .join(known, ["snapshot_id", "key"], "left").withColumn("known", F.col("known").isNotNull()).write.parquet(f"{folder}/keys"))
        parsed = (spark.read.schema(keys).parquet(f"{folder}/keys").groupBy("snapshot_id")
                  .agg(F.sum("parsed").alias("parsed"), F.count_if(~F.col("known")).alias("distinct_keys")))
        lines.join(parsed, "snapshot_id", "left").write.parquet(f"{folder}/totals")
        sinks.write_marker(spark, f"{work}/batches/{number}", folder)

    (stream_feed(spark, root, spec).writeStream.foreachBatch(count).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("lines", "parsed", "distinct_keys")}
    return (counted("totals", totals).groupBy("snapshot_id")
            .agg(F.max("snapshot_ts").alias("snapshot_ts"), sums["lines"].alias("lines"),
                 (sums["lines"] - sums["parsed"]).alias("rejected"), sums["distinct_keys"].alias("distinct_keys"))
            .select(F.lit(spec.feed).alias("feed"), "*"))


def feed_volume_by_snapshot_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per feed and snapshot: lines, rejected lines and distinct parsed keys; absent feeds have no row.

    Running counts: each call reads new files only.
    """
    work = work or new_run_dir(spark, "feed_volume_by_snapshot_stream")
    return reduce(DataFrame.unionByName, concurrently(*[partial(_counted, spark, root, spec, f"{work}/{spec.feed}") for spec in ENTITIES]))
