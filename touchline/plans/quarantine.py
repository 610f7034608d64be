"""Give quarantined rows a second chance once their player has arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import merge
from touchline.plans import refresh
from touchline.schemas import PLAYERS, STATS, TRANSFERS, EntitySpec
from touchline.session import new_run_dir
from touchline.sources import feeds
from touchline.sources.tables import read_table


def late_players(spark: SparkSession, root: str) -> DataFrame:
    """Players that a transfer or stat names but that were not stored from the start, with the first snapshot that sent them, if any."""
    named = [rows.select("player_id") for spec in (TRANSFERS, STATS)
             for rows in (read_table(spark, root, spec.name), feeds.ingest(read_table(spark, root, spec.feed), spec))]
    sent = (feeds.ingest(read_table(spark, root, PLAYERS.feed), PLAYERS).groupBy("player_id")
            .agg(F.min("snapshot_id").alias("first_snapshot")))
    return (reduce(DataFrame.union, named).where(F.col("player_id").isNotNull()).distinct()
            .join(read_table(spark, root, "players"), "player_id", "left_anti").join(sent, "player_id", "left"))


def stored_and_latest(stored: DataFrame, feed: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """The stored rows (snapshot_id null), and the latest parsed line of each key over all snapshots, which replaces them."""
    lines = feeds.ingest(feed, spec).withColumn("sent", F.struct("snapshot_id", "line_no"))
    latest = feeds.keep_last(lines, spec.key, order="sent", partition=()).select(*spec.columns, "snapshot_id")
    return stored.withColumn("snapshot_id", F.lit(None).cast("int")), latest


def recheck(versions: DataFrame, late: DataFrame) -> DataFrame:
    """Adds ``quarantined``, the player was unknown before the row's snapshot, and ``player_known`` by now."""
    stored = F.col("player_id").isNotNull() & F.col("_late").isNull()
    before = stored | F.coalesce(F.col("first_snapshot") < F.col("snapshot_id"), F.lit(False))
    return (versions.join(late.withColumn("_late", F.lit(True)), "player_id", "left")
            .withColumn("quarantined", ~before)
            .withColumn("player_known", stored | F.col("first_snapshot").isNotNull())
            .drop("_late", "first_snapshot"))


def release(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write transfers and appearance stats anew below ``folder`` and report every quarantined row.

    Each table is split by ``player_known``: the part ``true`` is the table with the released rows
    added, the part ``false`` is its error table.
    """
    # Late players are few, so they can be sent to the rows, which then needn't be shuffled and sorted by player.
    late_rows = late_players(spark, root)
    late_rows.write.parquet(f"{folder}/late_players")
    late, reports = spark.read.schema(late_rows.schema).parquet(f"{folder}/late_players"), []
    for spec in (TRANSFERS, STATS):
        stored, latest = stored_and_latest(read_table(spark, root, spec.name), read_table(spark, root, spec.feed), spec)
        never_sent = late.where(F.col("first_snapshot").isNull()).select("player_id")
        checked = recheck(merge.upsert(stored, latest, spec.key), late)
        lost = recheck(refresh.of_unknown_players(stored, latest, never_sent, spec.key).drop("reason"), late)
        # Written one by one, the parts needn't be told apart by sorting all rows.
        for known, rows in (("true", checked.where("player_known")), ("false", lost)):
            rows.drop("player_known").write.parquet(f"{folder}/{spec.name}/player_known={known}")
        reports.append(spark.read.schema(checked.schema).parquet(f"{folder}/{spec.name}").where("quarantined").select(
            F.lit(spec.name).alias("source_table"), F.col(spec.key).alias("row_id"), "player_id", "snapshot_id",
            F.col("player_known").cast("boolean").alias("released")))
    return reports[0].unionByName(reports[1])


def release_quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined transfers and appearance stats after all snapshots, and which of them are released."""
    return release(spark, root, new_run_dir(spark, "released"))
