"""Deal documents out to shards so that adding a shard moves as few of them as possible."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.common import materialised, table


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key, by jump consistent hashing.

    A key seeds a fixed sequence of random numbers.  Each says at which number of shards the key
    would next move, and the last such move below ``shards`` gives its place.  No table of shards is
    needed, and with one shard more a key stays or goes to the new one.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state[moving] >> np.uint64(33)) + np.uint64(1)) / 2.0 ** 31
        moves_to = ((shard[moving] + 1) / chance).astype(np.int64)
        stays = moves_to >= shards
        moving, moves_to = moving[~stays], moves_to[~stays]
        shard[moving] = moves_to
    return shard


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """All rows with ``shard`` and, for one shard more, ``grown_shard``; they replace columns of these names.

    The key alone decides, so copies of a row and rows without a key stay together.
    """
    docs = docs.drop("shard", "grown_shard")
    names = [*docs.columns, "shard", "grown_shard"]

    def place(batches):
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            places = [pa.array(jump(keys, count), pa.int32()) for count in (shards, shards + 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *places], names)

    hashed = docs.select("*", F.xxhash64(F.col(key).cast("string")))
    placed = [T.StructField(name, T.IntegerType()) for name in names[-2:]]
    return hashed.mapInArrow(place, T.StructType([*docs.schema, *placed]))


def with_slots(placed: DataFrame, order: list[str | Column]) -> DataFrame:
    """All rows with ``slot``, the place in their ``shard`` without gaps from 0.

    Rows are numbered within the part of the shard that one input partition holds, and parts follow
    each other, so neither a large shard nor a key with very many rows fills one task.
    """
    placed = materialised(placed).withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    at = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - 1
    return (placed.withColumn("_at", at).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_at")).drop("_part", "_before", "_at"))


def shard_plan(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, shard, grown_shard and slot, a row for each row.

    ``size`` is the text's length in UTF-8 bytes plus 1, for the mark that ends it; a null text is
    empty and has no checksum of its own.  Rows without doc_id share a shard.  Other columns are not
    read, and an empty table gives an empty plan.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return with_slots(with_shards(sized, shards), ["doc_id", "text_crc32", "size"])


def write_shards(docs: DataFrame, target: str, shards: int) -> None:
    """Write whole documents as one Parquet folder for each shard below ``target``, which must be new."""
    with_shards(docs, shards).drop("grown_shard").write.partitionBy("shard").parquet(target)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards, with the shard that each would have if there were nine."""
    return shard_plan(table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
