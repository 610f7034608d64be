"""Sharing the lines of one snapshot between tasks.  All lines are made up."""

from pyspark.sql import functions as F

from touchline.schemas import TEAMS
from touchline.sources import feeds


def _lines(spark, n: int):
    """Two snapshots one after the other, read by one task."""
    return spark.range(0, 2 * n, 1, 1).select(
        (F.col("id") / n + 1).cast("int").alias("snapshot_id"), (F.col("id") % n).alias("line_no"),
        F.lit("2025-01-05").cast("timestamp").alias("snapshot_ts"), (F.col("id") % n % 100).cast("string").alias("TeamID"),
        F.concat(F.lit("Team "), F.col("id")).alias("TeamName"))


def test_lines_of_one_snapshot_are_shared_before_they_are_parsed(spark):
    last = feeds.incoming(_lines(spark, 1000), TEAMS, 2)
    plan = last._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RebalancePartitions")
    assert sorted((r.team_id, r.team_name) for r in last.collect()) == [(i, f"Team {1900 + i}") for i in range(100)]


def test_no_task_gets_most_lines(spark):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in feeds.dealt_evenly(_lines(spark, 4000)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(sizes) == 8000 and max(sizes) < 4000
