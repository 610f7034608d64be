"""Arrival of feed files, exactly once, however many there are and in whatever order.

A feed is read as a file stream and its lines are appended to the job's folder through the Parquet
file sink.  The stream's checkpoint and the sink's commit log make each file count once, also when a
run stops half-way and starts again.  What the lines mean is decided when they are read back: the
snapshot and line number that each line carries order them, not the time of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import EntitySpec
from touchline.sources import sinks


def stream_feed(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """A file stream over one feed below ``root`` (a folder of files or one file)."""
    path = f"{root.rstrip('/')}/{spec.feed}.parquet"
    reader = spark.readStream.schema(spec.feed_schema)
    if sinks.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{spec.feed}.parquet").parquet(root)


def arrived(spark: SparkSession, root: str, specs: list[EntitySpec], work: str) -> dict[str, DataFrame]:
    """Take in all files of the feeds that are there by now; return every line that ever arrived.

    Called again with the same ``work`` folder it reads only the files that are new.
    """
    queries = [stream_feed(spark, root, spec).writeStream.format("parquet").option("path", f"{work}/lines/{spec.feed}")
               .option("checkpointLocation", f"{work}/checkpoints/{spec.feed}").trigger(availableNow=True).start()
               for spec in specs]
    for query in queries:
        query.awaitTermination()
    return {spec.feed: spark.read.schema(spec.feed_schema).parquet(f"{work}/lines/{spec.feed}")
            if sinks.list_dir(spark, f"{work}/lines/{spec.feed}") else spark.createDataFrame([], spec.feed_schema)
            for spec in specs}
