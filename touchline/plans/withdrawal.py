"""Take one faulty snapshot back out of the stored tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import ENTITIES, EntitySpec
from touchline.session import concurrently, new_run_dir
from touchline.sources import feeds, sinks
from touchline.sources.tables import read_table


def versions(stored: DataFrame, feed: DataFrame, spec: EntitySpec, snapshot_id: int) -> DataFrame:
    """Per key its row ``before`` and ``after`` snapshot ``snapshot_id`` is withdrawn, and whether that one's row was in force."""
    row, sent = F.struct(*spec.columns), F.struct("snapshot_id", "line_no")
    other = F.col("snapshot_id") != snapshot_id
    newest = feeds.ingest(feed, spec).groupBy(spec.key).agg(
        F.max_by(row, sent).alias("sent"), F.max_by(row, F.when(other, sent)).alias("sent_by_others"),
        (F.max("snapshot_id") == snapshot_id).alias("withdrawn"))
    old = stored.select(spec.key, row.alias("old"))
    return old.join(newest, spec.key, "full").select(
        spec.key, F.coalesce("sent", "old").alias("before"), F.coalesce("sent_by_others", "old").alias("after"),
        F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))


def withdraw(spark: SparkSession, root: str, snapshot_id: int, target: str) -> DataFrame:
    """Write the five stored tables without one snapshot below ``target``; return the rows that differ.

    All other snapshots stay applied.  The new tables lie in a folder of their own, which the marker
    ``target/current`` names once all five are written; the tables before are left as they are.
    """
    attempt = f"{target}/tables/{uuid.uuid4().hex}"

    def write(spec: EntitySpec) -> DataFrame:
        both = versions(read_table(spark, root, spec.name), read_table(spark, root, spec.feed), spec, snapshot_id)
        both.where("after is not null").select("after.*").write.parquet(f"{attempt}/{spec.name}")
        fields = F.array(*[F.col(f"after.{column}").cast("string") for column in spec.value_columns])
        gone = F.col("after").isNull()
        return both.where(F.col("withdrawn") & ~F.col("before").eqNullSafe(F.col("after"))).select(
            F.lit(spec.name).alias("entity"), F.col(spec.key).alias("key_id"), F.when(gone, "removed").otherwise("restored").alias("change"),
            F.when(~gone, fields).alias("fields"))

    reports = concurrently(*[lambda spec=spec: write(spec) for spec in ENTITIES])
    sinks.write_marker(spark, f"{target}/current", attempt)
    return reduce(DataFrame.union, reports)


def withdraw_snapshot(spark: SparkSession, root: str, snapshot_id: int = 2) -> DataFrame:
    return withdraw(spark, root, snapshot_id, new_run_dir(spark, "withdrawn"))
