"""Contracts that run at the same time with different clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import read_table


def contracts(transfers: DataFrame) -> DataFrame:
    """Each transfer with a player, a club, a date and a duration, as a contract up to but not including ``ends``."""
    known = transfers.where("player_id is not null and to_team_id is not null and trans_date is not null and contract_duration >= 1")
    return known.select("player_id", "trans_id", "to_team_id", F.col("trans_date").alias("begins"),
                        F.add_months("trans_date", F.col("contract_duration") * 12).alias("ends"))


def overlaps(transfers: DataFrame) -> DataFrame:
    """Pairs of contracts of one player with different clubs that share at least one day.

    The earlier contract is entered under every calendar year that it touches, the later one under
    the year in which it begins.  They meet there and nowhere else, so a pair appears once, and a
    player with a long history is spread over as many groups as there are years.
    """
    running = contracts(transfers)
    years = F.explode(F.sequence(F.year("begins"), F.year(F.date_sub("ends", 1))))
    earlier = running.select("player_id", years.alias("year"), F.struct("begins", "trans_id").alias("earlier"), "ends", "to_team_id")
    later = running.select("player_id", F.year("begins").alias("year"), F.struct("begins", "trans_id").alias("later"),
                           F.col("ends").alias("later_ends"), F.col("to_team_id").alias("later_team_id"))
    met = earlier.join(later, ["player_id", "year"]).where(
        (F.col("earlier") < F.col("later")) & (F.col("later.begins") < F.col("ends")) & (F.col("to_team_id") != F.col("later_team_id")))
    return met.select("player_id", F.col("earlier.trans_id").alias("earlier_trans_id"), F.col("later.trans_id").alias("later_trans_id"),
                      F.col("later.begins").alias("overlap_from"),
                      F.datediff(F.least("ends", "later_ends"), "later.begins").alias("overlap_days"))


def overlapping_contracts(spark: SparkSession, root: str) -> DataFrame:
    return overlaps(read_table(spark, root, "transfer_history"))
