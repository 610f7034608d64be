"""Transfer reports: spending, flows between countries, careers and top fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"


def transfer_spend_by_team(transfers: DataFrame) -> DataFrame:
    """Per team id: transfers in and out, fees paid and received, and the net balance.

    Each transfer becomes an incoming row for its destination and an
    outgoing row for its origin (a self-transfer counts both ways).
    """
    sides = F.explode(F.array(
        F.struct(F.col("to_team_id").alias("team_id"), F.lit(True).alias("incoming")),
        F.struct(F.col("from_team_id").alias("team_id"), F.lit(False).alias("incoming"))))
    rows = (transfers.select("trans_fee", sides.alias("s"))
            .select("s.team_id", "s.incoming", "trans_fee").filter(F.col("team_id").isNotNull()))
    zero = F.lit(0).cast(MONEY_SUM)
    agg = rows.groupBy("team_id").agg(
        F.count_if(F.col("incoming")).cast("long").alias("transfers_in"),
        F.count_if(~F.col("incoming")).cast("long").alias("transfers_out"),
        F.coalesce(F.sum(F.when(F.col("incoming"), F.col("trans_fee"))), zero).cast(MONEY_SUM).alias("fees_paid"),
        F.coalesce(F.sum(F.when(~F.col("incoming"), F.col("trans_fee"))), zero).cast(MONEY_SUM)
        .alias("fees_received"))
    return agg.withColumn("net", (F.col("fees_received") - F.col("fees_paid")).cast("decimal(29,2)"))


def transfer_country_flows(transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Number and value of transfers between the clubs' countries."""
    countries = teams.select("team_id", "country")
    t = (transfers.select("from_team_id", "to_team_id", "trans_fee")
         .join(countries.select(F.col("team_id").alias("from_team_id"), F.col("country").alias("from_country")),
               on="from_team_id", how="left")
         .join(countries.select(F.col("team_id").alias("to_team_id"), F.col("country").alias("to_country")),
               on="to_team_id", how="left"))
    return t.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("trans_fee"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_fee"))


def player_career_path(transfers: DataFrame) -> DataFrame:
    """Each player's destination clubs in transfer order (null dates last)."""
    t = transfers.filter(F.col("player_id").isNotNull())
    step = F.struct(F.col("trans_date").isNull().alias("_undated"), F.col("trans_date"),
                    F.col("trans_id"), F.col("to_team_id"))
    agg = t.groupBy("player_id").agg(F.array_sort(F.collect_list(step)).alias("_steps"),
                                     F.min("trans_date").alias("first_date"),
                                     F.max("trans_date").alias("last_date"))
    return agg.select("player_id", F.transform("_steps", lambda s: s["to_team_id"]).alias("path"),
                      F.size("_steps").cast("long").alias("transfers"), "first_date", "last_date")


def transfer_fee_rank_by_year(transfers: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest fees of each calendar year, equal fees sharing a rank.

    Ranks are computed over the distinct (year, fee) pairs, which are few,
    and joined back; the transfers themselves are never sorted per year.
    """
    t = (transfers.filter(F.col("trans_fee").isNotNull() & F.col("trans_date").isNotNull())
         .withColumn("year", F.year("trans_date").cast("int")))
    fees = t.select("year", "trans_fee").distinct()
    ranked = (fees.withColumn("fee_rank", F.dense_rank().over(
        Window.partitionBy("year").orderBy(F.col("trans_fee").desc())).cast("int"))
        .filter(F.col("fee_rank") <= top))
    return t.join(ranked, on=["year", "trans_fee"], how="inner").select(
        "year", "trans_id", "player_id", "trans_fee", "fee_rank")


def transfer_spend_by_team_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_spend_by_team(read_table(spark, root, "transfer_history"))


def transfer_country_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_country_flows(read_table(spark, root, "transfer_history"), read_table(spark, root, "teams"))


def player_career_path_job(spark: SparkSession, root: str) -> DataFrame:
    return player_career_path(read_table(spark, root, "transfer_history"))


def transfer_fee_rank_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_fee_rank_by_year(read_table(spark, root, "transfer_history"))
