"""Players over time: versions of their record, and what they did at each club."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schemas import PLAYERS
from touchline.sources import feeds
from touchline.sources.tables import read_table


def player_versions(players: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every player with the time from which, and until which, it holds.

    Stored rows come first and hold since ever (``valid_from`` null); then each snapshot's last
    parsed line.  A line that changes nothing makes no version.
    """
    lines = feeds.keep_last(feeds.ingest(feed, PLAYERS, keep_ts=True), PLAYERS.key)
    stored = players.select(*PLAYERS.columns, F.lit(None).cast("int").alias("snapshot_id"),
                            F.lit(None).cast("timestamp").alias("valid_from"))
    seen = stored.unionByName(lines.select(*PLAYERS.columns, "snapshot_id", F.col("snapshot_ts").alias("valid_from")))
    values = F.struct(*[c for c in PLAYERS.columns if c != PLAYERS.key])
    in_order = Window.partitionBy(PLAYERS.key).orderBy(F.col("snapshot_id").asc_nulls_first())
    return (seen.withColumn("new", ~F.lag(values).over(in_order).eqNullSafe(values)).where("new")
            .withColumn("version", F.row_number().over(in_order))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("player_id", "version", *[c for c in PLAYERS.columns if c != PLAYERS.key], "valid_from", "valid_to"))


def player_club_spells(transfers: DataFrame, stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Appearances, goals, assists and minutes of each player per spell at a club.

    A transfer opens a spell, the player's next transfer ends it.  Appearances before the first
    transfer form a row without club.  Stats are added up by player and day before they meet the
    transfers, so a player with very many appearance rows has at most one row for each day.
    """
    player = Window.partitionBy("player_id")
    following = F.lead("trans_date").over(player.orderBy("trans_date", "trans_id"))
    spells = (transfers.where("player_id is not null and trans_date is not null")
              .select("player_id", "trans_id", "trans_date", "to_team_id", following.alias("to_date"))
              .select("player_id", F.col("trans_date").alias("day"),
                      F.struct("trans_id", F.col("to_team_id").alias("team_id"), F.col("trans_date").alias("from_date"),
                               "to_date").alias("opened")))
    dated = matches.where("match_date is not null").select("match_id", F.col("match_date").alias("day"))
    days = (stats.where("player_id is not null").join(dated, "match_id").groupBy("player_id", "day")
            .agg(F.count(F.lit(1)).alias("appearances"), F.sum("goals").alias("goals"),
                 F.sum("assists").alias("assists"), F.sum("mins_played").alias("minutes")))
    # On the day of a transfer the transfer comes first.
    until_now = (player.orderBy("day", F.col("opened").isNull(), "opened.trans_id")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (spells.unionByName(days, allowMissingColumns=True)
              .withColumn("spell", F.last("opened", ignorenulls=True).over(until_now))
              .withColumn("first_date", F.min("opened.from_date").over(player)))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("appearances", "goals", "assists", "minutes")]
    to_date = F.when(F.col("spell").isNull(), F.col("first_date")).otherwise(F.col("spell.to_date"))
    return (placed.groupBy("player_id", "spell", "first_date").agg(*sums)
            .select("player_id", "spell.trans_id", "spell.team_id", "spell.from_date", to_date.alias("to_date"),
                    "appearances", "goals", "assists", "minutes"))


def player_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return player_versions(read_table(spark, root, "players"), read_table(spark, root, "player_feed"))


def player_club_spells_job(spark: SparkSession, root: str) -> DataFrame:
    return player_club_spells(*(read_table(spark, root, name) for name in ("transfer_history", "player_stats", "match_results")))
