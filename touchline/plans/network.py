"""The transfer network: clubs linked by player transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import graph
from touchline.sources.tables import read_table


def _linked(transfers: DataFrame) -> DataFrame:
    return transfers.filter(F.col("from_team_id").isNotNull() & F.col("to_team_id").isNotNull()) \
        .select(F.col("from_team_id").alias("src"), F.col("to_team_id").alias("dst"))


def transfer_network_components(spark: SparkSession, transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Connected groups of clubs (directions ignored), labelled by their smallest id."""
    ids = (teams.select(F.col("team_id").alias("id"))
           .union(transfers.select(F.col("from_team_id").alias("id")))
           .union(transfers.select(F.col("to_team_id").alias("id")))
           .filter(F.col("id").isNotNull()).distinct())
    labels = graph.connected_components(spark, ids, _linked(transfers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="label").select(F.col("id").alias("team_id"),
                                                 F.col("label").alias("component_id"), "component_size")


def transfer_pagerank(spark: SparkSession, transfers: DataFrame) -> DataFrame:
    """PageRank of clubs over transfer counts (self-loops count)."""
    edges = _linked(transfers).withColumn("w", F.lit(1.0))
    return graph.pagerank(spark, edges).select(F.col("id").alias("team_id"), F.col("r").alias("rank"))


def transfer_path_hops(spark: SparkSession, transfers: DataFrame, teams: DataFrame,
                       source: int | None = None) -> DataFrame:
    """Fewest transfer steps from ``source`` (default: smallest team id) to each reachable club."""
    if source is None:
        start = teams.agg(F.min("team_id").alias("id"))
    else:
        start = teams.sparkSession.range(1).select(F.lit(source).cast("long").alias("id"))
    return graph.bfs_hops(spark, _linked(transfers), start).select(
        F.col("id").alias("team_id"), F.col("hops").cast("int"))


def transfer_network_components_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_network_components(spark, read_table(spark, root, "transfer_history"),
                                       read_table(spark, root, "teams"))


def transfer_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_pagerank(spark, read_table(spark, root, "transfer_history"))


def transfer_path_hops_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_path_hops(spark, read_table(spark, root, "transfer_history"),
                              read_table(spark, root, "teams"))
