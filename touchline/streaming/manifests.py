"""Refreshes from snapshots whose files arrive piecemeal and in any order.

The inbox holds ``files/<feed>/*.csv`` and ``manifests/*.json``.  A manifest names a snapshot's files
and how many lines each has, and only with all of them is the snapshot applied.  Files and manifests
appear whole, by a rename, and keep their content; a corrected file comes under a new name with a new
manifest.  Each file is read once, when it arrives, and waits as a table until its snapshot is whole.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import merge
from touchline.plans import refresh
from touchline.schemas import ENTITIES, EntitySpec
from touchline.session import concurrently
from touchline.sources import sinks
from touchline.sources.csv_files import read_records
from touchline.sources.feeds import FILE_STRIDE

MANIFEST = "snapshot_id int, snapshot_ts timestamp, files array<struct<feed:string,name:string,lines:bigint>>"
FILES = "feed string, name string, arrived long, batch string"
CHANGES = "entity string, inserted long, updated long"
STATUS = ["snapshot_id", "feed", "name", "lines", "arrived"]


def _line_schema(spec: EntitySpec) -> T.StructType:
    return T.StructType([T.StructField("_name", T.StringType()), T.StructField("_record", T.LongType()),
                         *[T.StructField(f.header, T.StringType()) for f in spec.fields]])


def _take_in(spark: SparkSession, paths: list[str], batch: str) -> None:
    """Write the lines of newly arrived files, and how many each has, into a folder of their own."""
    def take(spec: EntitySpec) -> DataFrame | None:
        own = [path for path in paths if path.split("/")[-2] == spec.feed]
        if not own:
            return None
        lines = read_records(spark, own, [f.header for f in spec.fields]).withColumn("_name", F.element_at(F.split("_file", "/"), -1))
        lines.select(*_line_schema(spec).fieldNames()).write.parquet(f"{batch}/{spec.feed}")
        found = (spark.read.schema(_line_schema(spec)).parquet(f"{batch}/{spec.feed}")
                 .groupBy(F.col("_name").alias("name")).agg(F.count(F.lit(1)).alias("arrived")))
        named = spark.createDataFrame([(path.split("/")[-1],) for path in own], "name string")
        return named.join(found, "name", "left").select(
            F.lit(spec.feed).alias("feed"), "name", F.coalesce("arrived", F.lit(0)).cast("long").alias("arrived"),
            F.lit(batch).alias("batch"))

    counts = [found for found in concurrently(*(partial(take, spec) for spec in ENTITIES)) if found is not None]
    if counts:
        reduce(DataFrame.union, counts).coalesce(1).write.parquet(f"{batch}/files")


def arrived_files(spark: SparkSession, inbox: str, work: str) -> DataFrame:
    """Take in all files that are new, and return every file ever taken in with its number of lines.

    A file stream remembers which files it has seen.  A batch of them counts once its marker is
    written, so a batch that is repeated after a stop leaves nothing twice.
    """
    def take(files: DataFrame, number: int) -> None:
        if sinks.read_marker(spark, f"{work}/batches/{number}") is None:
            batch = f"{work}/lines/{uuid.uuid4().hex}"
            _take_in(spark, [row["path"] for row in files.select("path").collect()], batch)
            sinks.write_marker(spark, f"{work}/batches/{number}", batch)

    schema = "path string, modificationTime timestamp, length long, content binary"
    (spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", "*.csv").load(f"{inbox}/files/*")
     .writeStream.foreachBatch(take).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    batches = [sinks.read_marker(spark, f"{work}/batches/{number}") for number in sinks.list_dir(spark, f"{work}/batches")]
    held = [f"{batch}/files" for batch in batches if sinks.exists(spark, f"{batch}/files")]
    return spark.read.schema(FILES).parquet(*held) if held else spark.createDataFrame([], FILES)


def file_status(spark: SparkSession, inbox: str, arrived: DataFrame) -> DataFrame:
    """Every file that a manifest names, with the lines stated and arrived (null if it is not there yet).

    If a snapshot has several manifests, the last by name counts.
    """
    newest = F.max_by(F.struct("snapshot_ts", "files"), F.col("_metadata.file_name")).alias("newest")
    named = (spark.read.schema(MANIFEST).option("multiLine", True).json(f"{inbox}/manifests").groupBy("snapshot_id").agg(newest)
             .select("snapshot_id", "newest.snapshot_ts", F.inline("newest.files")))
    return named.join(arrived, ["feed", "name"], "left")


def _snapshot_lines(spark: SparkSession, files: DataFrame, snapshot_id: int) -> dict[str, DataFrame]:
    """The lines of one snapshot in feed layout, numbered through its files in order of their names."""
    files = files.where(F.col("snapshot_id") == snapshot_id)
    rank = F.row_number().over(Window.partitionBy("feed").orderBy("name")) - 1
    ranked = files.select("snapshot_id", "snapshot_ts", F.col("feed").alias("_feed"), F.col("name").alias("_name"), rank.alias("_rank"))
    folders: dict[str, list[str]] = {}
    for row in files.select("feed", "batch").distinct().collect():
        folders.setdefault(row["feed"], []).append(f"{row['batch']}/{row['feed']}")
    lines = {}
    for spec in ENTITIES:
        held = folders.get(spec.feed)
        lines[spec.feed] = spark.createDataFrame([], spec.feed_schema)
        if held:
            own = ranked.where(F.col("_feed") == spec.feed)
            lines[spec.feed] = (spark.read.schema(_line_schema(spec)).parquet(*held).join(F.broadcast(own), "_name")
                                .withColumn("line_no", F.col("_rank") * F.lit(FILE_STRIDE) + F.col("_record"))
                                .select(*spec.feed_schema.fieldNames()))
    return lines


def _changes(spark: SparkSession, state: dict[str, DataFrame], attempt: str) -> DataFrame:
    """How many keys of each stored table the snapshot's lines inserted and updated."""
    parts = []
    for spec in ENTITIES:
        incoming = spark.read.schema(spec.schema).parquet(f"{attempt}/_incoming_{spec.name}")
        near, _ = merge.split_by_keys(state[spec.name], incoming, spec.key)
        found = merge.classify_changes(near, incoming, spec.key, report_absent=False)
        parts.append(found.agg(F.lit(spec.name).alias("entity"), F.count_if(F.col("change") == "inserted").alias("inserted"),
                               F.count_if(F.col("change") == "updated").alias("updated")))
    return reduce(DataFrame.union, parts)


def refresh_by_manifest(spark: SparkSession, inbox: str, root: str, work: str) -> DataFrame:
    """Apply every snapshot that is whole, in order, each as one refresh; a row for each snapshot and table.

    A snapshot is whole if all files of its manifest are there with the stated numbers of lines.  It
    waits for all snapshots with smaller numbers that have a manifest.  The stored tables are those
    below ``root`` at first, and afterwards those that the last refresh left in ``work``.  Called again
    with the same ``work``, it takes in what is new, so files may arrive in any order over any number
    of runs, and a run that stopped half-way is continued.  A snapshot whose number is below one that
    was applied cannot be applied any more and is an error.

    Columns: snapshot_id, entity, applied, the lines arrived, the keys inserted and updated and the
    rows stored afterwards; the last three are null until the snapshot is applied.
    """
    store = refresh.Store(f"{work}/store")
    files = file_status(spark, inbox, arrived_files(spark, inbox, work))
    whole = (files.groupBy("snapshot_id").agg(F.every(F.coalesce(F.col("lines") == F.col("arrived"), F.lit(False))).alias("whole"))
             .orderBy("snapshot_id").collect())
    applied = store.published(spark)
    for snapshot_id in [row["snapshot_id"] for row in whole if row["snapshot_id"] not in applied]:
        if not next(row["whole"] for row in whole if row["snapshot_id"] == snapshot_id):
            break
        if applied and snapshot_id < max(applied):
            raise ValueError(f"the manifest of snapshot {snapshot_id} arrived after snapshot {max(applied)} was applied")
        state = refresh.state_before(spark, store, root, snapshot_id)
        attempt = store.new_attempt(snapshot_id)
        outputs = refresh.apply_snapshot(spark, state, _snapshot_lines(spark, files, snapshot_id), snapshot_id, attempt)
        _changes(spark, state, attempt).coalesce(1).write.parquet(f"{attempt}/_changes")
        refresh.publish(spark, store, snapshot_id, attempt, outputs)
        applied[snapshot_id] = attempt
    return _report(spark, files, store.published(spark))


def _report(spark: SparkSession, files: DataFrame, applied: dict[int, str]) -> DataFrame:
    entities = spark.createDataFrame([(spec.feed, spec.name) for spec in ENTITIES], "feed string, entity string")
    lines = files.groupBy("snapshot_id", "feed").agg(F.sum("arrived").alias("lines"))
    done = spark.createDataFrame([], f"{CHANGES}, stored_rows long, snapshot_id int")
    for snapshot_id, attempt in applied.items():
        stored = refresh.manifest(spark, attempt).select(F.col("output_name").alias("entity"), F.col("row_count").alias("stored_rows"))
        changes = spark.read.schema(CHANGES).parquet(f"{attempt}/_changes")
        done = done.unionByName(changes.join(stored, "entity").withColumn("snapshot_id", F.lit(snapshot_id)))
    return (files.select("snapshot_id").distinct().crossJoin(F.broadcast(entities))
            .join(lines, ["snapshot_id", "feed"], "left").join(done, ["snapshot_id", "entity"], "left")
            .select("snapshot_id", "entity", F.col("stored_rows").isNotNull().alias("applied"),
                    F.coalesce("lines", F.lit(0)).alias("lines"), "inserted", "updated", "stored_rows"))


def unfinished_files(spark: SparkSession, inbox: str, work: str) -> DataFrame:
    """Files whose number of lines differs from their manifest, or that are not there yet."""
    files = file_status(spark, inbox, arrived_files(spark, inbox, work))
    return files.where(~F.col("lines").eqNullSafe(F.col("arrived"))).select(*STATUS)
