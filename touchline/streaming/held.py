"""Hold transfers and appearance lines of unknown players until the player arrives."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import PLAYERS, STATS, TRANSFERS
from touchline.session import new_run_dir
from touchline.sources import sinks
from touchline.sources.feeds import players_named
from touchline.sources.tables import read_table
from touchline.streaming.snapshots import stream_feed

LINE = "feed string, snapshot_id int, line_no long, player_id long, snapshot_ts timestamp"
HELD = ["feed", "snapshot_id", "line_no", "player_id", "snapshot_ts"]
RESULT = ["feed", "snapshot_id", "line_no", "player_id", "status", "released_at"]
DECIDED = f"{LINE}, status string, released_at timestamp"


def held_for_player_stream(spark: SparkSession, root: str, max_wait: int = 10, work: str | None = None) -> DataFrame:
    """Every line held back because its player was unknown, and what became of it.

    A line is held unless its player is among the stored ones or arrived earlier; one that comes at
    the same time comes too late.  It is ``released`` if the player arrives within ``max_wait`` days,
    ``expired`` once the feeds have moved on by more than that, and ``waiting`` until then.

    Each call reads only new feed files.  Between calls the job keeps the waiting lines and the time
    at which each player arrived; released and expired lines go to tables of their own,
    ``work/state/*/decided``, each line once.  A batch counts with its marker, so one that stopped
    half-way leaves no trace.  Feeds should bring their lines of one time together: a line that
    expired stays so.
    """
    work = work or new_run_dir(spark, "held_for_player")
    feeds = [players_named(stream_feed(spark, root, spec), spec) for spec in (PLAYERS, STATS, TRANSFERS)]
    stored = read_table(spark, root, PLAYERS.name).select("player_id", F.lit(True).alias("stored"))

    def state(number: int, name: str, schema: str) -> DataFrame:
        folder = sinks.read_marker(spark, f"{work}/batches/{number}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}") if folder else spark.createDataFrame([], schema)

    def decide(batch: DataFrame, number: int) -> None:
        if sinks.read_marker(spark, f"{work}/batches/{number}") is not None:
            return
        folder = f"{work}/state/{uuid.uuid4().hex}"
        batch.write.parquet(f"{folder}/lines")
        lines = spark.read.schema(batch.schema).parquet(f"{folder}/lines")
        parsed, sent = lines.where("parses"), F.col("feed") == PLAYERS.feed
        (state(number - 1, "arrivals", "player_id long, arrival timestamp")
         .union(parsed.where(sent).select("player_id", "snapshot_ts")).groupBy("player_id").agg(F.min("arrival").alias("arrival"))
         .write.parquet(f"{folder}/arrivals"))
        arrivals = spark.read.schema("player_id long, arrival timestamp").parquet(f"{folder}/arrivals")
        (state(number - 1, "clock", "now timestamp").union(lines.select("snapshot_ts")).agg(F.max("now").alias("now"))
         .write.parquet(f"{folder}/clock"))
        now = spark.read.schema("now timestamp").parquet(f"{folder}/clock").first()["now"]

        new = (parsed.where(~sent).join(stored, "player_id", "left").join(arrivals, "player_id", "left")
               .where(F.col("stored").isNull() & ~F.coalesce(F.col("arrival") < F.col("snapshot_ts"), F.lit(False))))
        held = new.select(*HELD).union(state(number - 1, "waiting", LINE).select(*HELD)).join(arrivals, "player_id", "left")
        until = F.col("snapshot_ts") + F.make_dt_interval(F.lit(max_wait))
        status = F.when(F.col("arrival") <= until, "released").when(F.lit(now) > until, "expired").otherwise("waiting")
        judged = held.withColumn("status", status).withColumn("released_at", F.when(F.col("status") == "released", F.col("arrival"))).drop("arrival")
        judged.where("status = 'waiting'").select(*HELD).write.parquet(f"{folder}/waiting")
        judged.where("status != 'waiting'").select(*HELD, "status", "released_at").write.parquet(f"{folder}/decided")
        sinks.write_marker(spark, f"{work}/batches/{number}", folder)

    (reduce(DataFrame.union, feeds).writeStream.foreachBatch(decide).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    batches = sorted(map(int, sinks.list_dir(spark, f"{work}/batches")))
    waiting = state(batches[-1] if batches else -1, "waiting", LINE).withColumn("status", F.lit("waiting"))
    decided = [state(number, "decided", DECIDED) for number in batches]
    return reduce(DataFrame.unionByName, decided, waiting.withColumn("released_at", F.lit(None).cast("timestamp"))).select(*RESULT)
