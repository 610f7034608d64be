"""Read CSV files whose fields may hold line breaks, with every file split over many tasks.

Where a file is cut, nobody can tell by looking whether the next line begins a record or lies within
quotes.  It follows from the number of quotes before it: each block counts its own, the small table
of blocks is added up, and then every block knows how it begins.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ensure_checkpoint_dir

BLOCK = ["_file", "_start"]


def _with_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_odd``, ``_outside`` and ``_inside`` to lines that come in order, block after block."""
    last, carried = None, np.zeros(3, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts, quotes = batch["_file"], batch["_start"].to_numpy(), batch["_quotes"].to_numpy().astype(np.int64)
        names = files.dictionary_encode().indices.to_numpy()
        new = np.append((files[0].as_py(), starts[0]) != last, (np.diff(names) != 0) | (np.diff(starts) != 0))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        continued = ~np.logical_or.accumulate(new)

        def running(values: np.ndarray, before: int) -> np.ndarray:
            total = np.cumsum(values)
            return total - (total - values)[first] + continued * before

        so_far = running(quotes, carried[0])
        odd = (so_far - quotes) % 2
        outside, inside = running(1 - odd, carried[1]), running(odd, carried[2])
        last, carried = (files[-1].as_py(), starts[-1]), np.array([so_far[-1], outside[-1], inside[-1]])
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (odd, outside, inside))],
                                         names=[*batch.schema.names, "_odd", "_outside", "_inside"])


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines with the parity of the quotes before them in their block, and records begun up to them.

    ``_outside`` counts the records if the block begins outside quotes, ``_inside`` if within.  A task
    reads its blocks from start to end, so it counts along and no line is shuffled or sorted.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_at"), quotes.alias("_quotes")))
    counted = [T.StructField(name, T.LongType()) for name in ("_odd", "_outside", "_inside")]
    return lines.mapInArrow(_with_parity, T.StructType([*lines.schema, *counted]))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row for each block: whether it begins within quotes, the records begun before it and its file's header."""
    ensure_checkpoint_dir(lines.sparkSession)
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("_quoted"), F.col("_inside")).otherwise(F.col("_outside"))
    return (lines.groupBy(*BLOCK)
            .agg(F.sum("_quotes").alias("_quotes"), F.max("_outside").alias("_outside"), F.max("_inside").alias("_inside"),
                 F.min_by("value", "_at").alias("_first"))
            .withColumn("_quoted", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2 == 1)
            .select(*BLOCK, "_quoted", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("_before"),
                    F.first("_first").over(Window.partitionBy("_file").orderBy("_start")).alias("_header"))
            .checkpoint())


def _columns(header: str) -> list[str]:
    """The names in a header line."""
    return next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]), [])


def read_records(spark: SparkSession, paths: str | list[str], names: list[str]) -> DataFrame:
    """All records of CSV files with a header line: ``_file``, ``_record`` (from 1) and the fields ``names`` as text.

    Fields are found by the header of their own file, so files may order their columns differently;
    headers hold no line breaks.  Quotes inside a quoted field are doubled, and quotes occur only in
    quoted fields.  Empty lines are skipped, and empty fields are null.
    """
    lines = _lines(spark, paths)
    blocks = _blocks(lines)
    headers = [row["_header"] for row in blocks.select("_header").distinct().collect()]
    if not headers:
        return spark.createDataFrame([], T.StructType([T.StructField("_file", T.StringType()), T.StructField("_record", T.LongType()),
                                                       *[T.StructField(name, T.StringType()) for name in names]]))
    quoted = F.col("_quoted").cast("int")
    placed = (lines.join(F.broadcast(blocks), BLOCK)
              .withColumn("_record", F.col("_before") + F.when(F.col("_quoted"), F.col("_inside")).otherwise(F.col("_outside")) - 1)
              .withColumn("_whole", (F.col("_odd") == quoted) & (F.col("_quotes") % 2 == 0)))
    pieces = F.array_sort(F.collect_list(F.struct("_start", "_at", "value")))
    broken = (placed.where(~F.col("_whole")).groupBy("_file", "_header", "_record")
              .agg(F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("text")))
    records = (placed.where("_whole").select("_file", "_header", "_record", F.col("value").alias("text")).union(broken)
               .where(F.col("_record") > 0).withColumn("text", F.regexp_replace("text", r"\r\z", "")).where(F.col("text") != ""))
    # Each record is parsed once. As a plain column, the parser would run again for every mention of a field in later filters.
    columns = {header: _columns(header) for header in headers}
    layout = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(1, *map(len, columns.values())))])
    parsed = records.select("_file", "_record", "_header", F.inline(F.array(F.from_csv("text", layout.simpleString(), {"escape": '"'}))))
    fields = [F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("_header") == header, F.col(f"c{found.index(name)}"))
                                                       for header, found in columns.items() if name in found]).alias(name) for name in names]
    return parsed.select("_file", "_record", *fields)
