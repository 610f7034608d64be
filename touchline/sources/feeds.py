"""Snapshot feeds: bind CSV headers to canonical columns, type them, quarantine bad lines.

A feed row is one CSV line of one snapshot: ``snapshot_id``, ``line_no``,
``snapshot_ts`` and the raw text of every field under its CSV header.  Parsing
is a single narrow projection (no shuffle), so it runs at scan speed and the
``snapshot_id`` filter of a one-snapshot job reaches the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.parsing import ParsedField, parse_field
from touchline.schemas import ENTITIES, FEED_META, EntitySpec
from touchline.sources.csv_files import read_records

META = FEED_META.fieldNames()

MISSING_KEY = "missing key"
BAD_VALUE = "bad value"

FILE_STRIDE = 1 << 40


def _raw(feed: DataFrame, header: str) -> Column:
    # Bind by header name; a header absent from the file reads as all-missing.
    if header in feed.columns:
        return F.col(header).cast("string")
    return F.lit(None).cast("string")


def _parsed(feed: DataFrame, spec: EntitySpec) -> dict[str, ParsedField]:
    return {f.column: parse_field(_raw(feed, f.header), f.kind) for f in spec.fields}


def _line_ok(spec: EntitySpec, fields: dict[str, ParsedField]) -> Column:
    ok = fields[spec.key].present
    for f in spec.fields:
        if f.kind != "text":
            ok = ok & ~fields[f.column].bad
    return ok


def ingest(feed: DataFrame, spec: EntitySpec, keep_ts: bool = False) -> DataFrame:
    """Parsed lines of a feed: canonical names and types, bad lines dropped.

    Repeated lines and repeated keys are all kept; ``snapshot_id`` and
    ``line_no`` pass through (and ``snapshot_ts`` when ``keep_ts``).
    """
    fields = _parsed(feed, spec)
    meta = META if keep_ts else ["snapshot_id", "line_no"]
    cols = [F.col(m) for m in meta] + [fields[f.column].value.alias(f.column) for f in spec.fields]
    return feed.filter(_line_ok(spec, fields)).select(*cols)


def players_named(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every line with the player that it names and whether it ``parses``; bad lines stay, for their time."""
    fields = _parsed(feed, spec)
    return feed.select(F.lit(spec.feed).alias("feed"), "snapshot_id", "line_no", fields["player_id"].value.alias("player_id"),
                       "snapshot_ts", _line_ok(spec, fields).alias("parses"))


_PROBLEM = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("problem", T.StringType()),
])


def rejects(feed: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per field that stops a line from loading.

    ``bad value`` for a present field that does not parse, ``missing key`` for
    a missing key field.  A line appears here exactly when ``ingest`` drops it.
    """
    fields = _parsed(feed, spec)
    problems = []
    for f in spec.fields:
        p = fields[f.column]
        if f.column == spec.key:
            problem = F.when(~p.present, F.lit(MISSING_KEY)).when(p.bad, F.lit(BAD_VALUE))
        elif f.kind == "text":
            continue
        else:
            problem = F.when(p.bad, F.lit(BAD_VALUE))
        problems.append(F.when(problem.isNotNull(),
                               F.struct(F.lit(f.header).alias("column_name"),
                                        _raw(feed, f.header).alias("raw_value"),
                                        problem.alias("problem"))))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    return (feed.select("snapshot_id", "line_no", F.explode(found).alias("p"))
            .select(F.lit(spec.feed).alias("feed"), "snapshot_id", "line_no",
                    "p.column_name", "p.raw_value", "p.problem"))


def keep_last(parsed: DataFrame, key: str, order: str = "line_no",
              partition: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Per (partition, key), the row with the largest ``order`` value.

    Written as an aggregate of ``max(struct(order, ...))`` so partial
    aggregation collapses a hot key on the map side before the shuffle: a key
    holding a third of the lines still costs one row per map task.
    """
    group = [*partition, key]
    rest = [c for c in parsed.columns if c not in group and c != order]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_last")
    return (parsed.groupBy(*group).agg(packed)
            .select(*group, F.col("_last." + order).alias(order),
                    *[F.col("_last." + c).alias(c) for c in rest]))


def incoming(feed: DataFrame, spec: EntitySpec, snapshot_id: int) -> DataFrame:
    """Parsed lines of one snapshot, the last line per key winning, in stored layout."""
    one = ingest(dealt_evenly(feed.filter(F.col("snapshot_id") == F.lit(snapshot_id))), spec)
    return keep_last(one, spec.key).select(*spec.columns)


def dealt_evenly(lines: DataFrame) -> DataFrame:
    """The same lines in partitions of even, limited size.

    Feed files mostly hold their snapshots one after the other, so few tasks read all lines of one
    snapshot.  Those would parse and sort more lines each, the larger the files are.
    """
    return lines.hint("rebalance", "line_no")


def snapshot_time(feed: DataFrame, snapshot_id: int) -> Column:
    """The arrival time of a snapshot as a lazy scalar subquery."""
    return (feed.filter(F.col("snapshot_id") == F.lit(snapshot_id))
            .agg(F.max("snapshot_ts")).scalar())


def all_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected fields of all five feeds."""
    parts = [rejects(feeds[e.feed], e) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def read_csv_snapshot(spark: SparkSession, path: str, spec: EntitySpec, snapshot_id: int,
                      snapshot_ts: str | None, line_breaks: bool = False) -> DataFrame:
    """Read CSV snapshot files into feed layout.

    Every field is read as text and bound by header name, so reordered or
    extra columns are harmless.  ``line_no`` follows the files by name and the
    lines within them, without a global sort: it is the file's rank times
    ``FILE_STRIDE``, plus the line's position in its file.  Files are ranked from
    their names alone, one row for each.

    Quotes inside a quoted field are doubled.  Fields may hold line breaks only with
    ``line_breaks``; quotes then occur only around fields.  Large files are split either way.
    """
    if line_breaks:
        return read_csv_snapshots(spark, {snapshot_id: path}, spec, {snapshot_id: snapshot_ts})
    return _feed_lines(_single_lines(spark, path), _files(spark, path, snapshot_id, snapshot_ts), spec)


def read_csv_snapshots(spark: SparkSession, folders: Mapping[int, str], spec: EntitySpec,
                       times: Mapping[int, str | None]) -> DataFrame:
    """Read the CSV folders of several snapshots in one go, as ``read_csv_snapshot`` does with ``line_breaks``."""
    files = reduce(DataFrame.union, [_files(spark, path, snapshot_id, times.get(snapshot_id)) for snapshot_id, path in folders.items()])
    return _feed_lines(read_records(spark, list(folders.values()), [f.header for f in spec.fields]), files, spec)


def _files(spark: SparkSession, path: str, snapshot_id: int, snapshot_ts: str | None) -> DataFrame:
    return (spark.read.format("binaryFile").load(path)
            .select(F.col("_metadata.file_path").alias("_file"), F.lit(snapshot_id).cast("int").alias("snapshot_id"),
                    F.lit(snapshot_ts).cast("timestamp").alias("snapshot_ts")))


def _feed_lines(raw: DataFrame, files: DataFrame, spec: EntitySpec) -> DataFrame:
    """Feed layout for numbered lines, given the snapshot of each file."""
    rank = F.row_number().over(Window.partitionBy("snapshot_id").orderBy("_file")) - 1
    line_no = F.col("_rank") * F.lit(FILE_STRIDE) + F.col("_record")
    return raw.join(F.broadcast(files.withColumn("_rank", rank)), "_file").select(
        "snapshot_id", line_no.cast("long").alias("line_no"), "snapshot_ts",
        *[_raw(raw, f.header).alias(f.header) for f in spec.fields])


def _single_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with ``_record``: the byte offset of their input split plus their position inside it.

    A split of ``b`` bytes holds fewer than ``b`` lines, so numbers grow strictly; the numbering
    window is partitioned by split, which bounds every group.
    """
    split = Window.partitionBy("_file", "_start").orderBy("_pos")
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("mode", "PERMISSIVE").option("escape", '"').csv(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_start", F.col("_metadata.file_block_start"))
            .withColumn("_pos", F.monotonically_increasing_id())
            .withColumn("_record", F.col("_start") + F.row_number().over(split)))


def load_csv_snapshots(spark: SparkSession, folders: Mapping[tuple[str, int], str], target: str) -> dict[str, DataFrame]:
    """Load CSV extracts into a typed table for each entity, written below ``target``.

    ``folders`` has the CSV folder of each feed and snapshot.  The tables hold ``snapshot_id`` and
    the canonical columns, with the last parsed line of each key in each snapshot.
    """
    tables = {}
    for spec in ENTITIES:
        own = {snapshot_id: folder for (feed, snapshot_id), folder in folders.items() if feed == spec.feed}
        feed = read_csv_snapshots(spark, own, spec, {}) if own else spark.createDataFrame([], spec.feed_schema)
        path = f"{target}/{spec.name}"
        keep_last(ingest(feed, spec), spec.key).select("snapshot_id", *spec.columns).write.parquet(path)
        tables[spec.name] = spark.read.parquet(path)
    return tables
