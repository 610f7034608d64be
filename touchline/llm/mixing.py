"""Mix documents of several sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import materialised, table

WORD = "[^\\x20\\x09-\\x0D]+"
BLOCK = 2048
SETTLED = 1e-9
LANDING = 10


def source_targets(units: DataFrame, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Words to take from each source.

    The sources in code-point order, null last, get the weights in turn and share all words.  A
    source gives at most ``cap`` times what it has; what it cannot give is shared by the others by
    weight.  That is one price per unit of weight: the largest over the sources sorted by how soon
    they are exhausted.  The windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    soonest = Window.orderBy("ready", F.col("source").asc_nulls_last())
    before, after = (soonest.rowsBetween(Window.unboundedPreceding, -1),
                     soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (units.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(cap))).withColumn("ready", F.col("most") / F.col("weight"))
            .withColumn("price", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("target", F.least("most", F.max("price").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> list[int]:
    """Move the chances to 0 or 1 and keep their sum and the expected total size; return what stays open.

    Three open units have a direction that changes neither total.  Walking along it, either way with
    the odds that keep every unit's chance, settles at least one of them; two stay open in the end.
    """
    window: list[int] = []
    draws = random.random(len(chance) + 1)
    for k in range(len(chance)):
        if not SETTLED < chance[k] < 1 - SETTLED:
            chance[k] = round(chance[k])
            continue
        window.append(k)
        if len(window) < 3:
            continue
        a, b, c = (float(size[i]) for i in window)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        steps = [(i, w) for i, w in zip(window, way, strict=True) if w]
        up = min((1 - chance[i]) / w if w > 0 else chance[i] / -w for i, w in steps)
        down = min(chance[i] / w if w > 0 else (1 - chance[i]) / -w for i, w in steps)
        step = up if draws[k] * (up + down) < down else -down
        for i, w in steps:
            chance[i] += step * w
            if not SETTLED < chance[i] < 1 - SETTLED:
                chance[i] = round(chance[i])
                window.remove(i)
    return window


def land(chance: np.ndarray, size: np.ndarray, left: list[int]) -> None:
    """Settle the last units together, by the choice that changes the total size and number least."""
    choices = np.array(list(product((0, 1), repeat=len(left))))
    change = choices - chance[left]
    cost = np.abs(change @ size[left]) / max(size.mean(), 1) + np.abs(change.sum(axis=1)) / 10
    chance[left] = choices[cost.argmin()]


def settle(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["place", "doc_id"], ignore_index=True)
    chance, size = group["chance"].to_numpy(float, copy=True), group["size"].to_numpy(float)
    random = np.random.default_rng(zlib.crc32(group["place"].to_numpy("int64").tobytes()))
    if not group["last"].iloc[0]:
        fly(chance, size, random)
    else:
        flying = max(0, len(group) - LANDING)
        left = fly(chance[:flying], size[:flying], random)
        land(chance, size, left + list(range(flying, len(group))))
    return group.assign(chance=chance)


def balanced_copies(units: DataFrame) -> DataFrame:
    """How often to take each unit, 0 times included, so that every source meets its target.

    ``units``: doc_id, source, size and ``rate``, the expected number of copies.  The whole part of
    the rate is taken for sure.  For the rest each source's units are dealt into blocks; a block
    settles all but two units, and these meet in the next round's blocks until one block is left.
    That one lands its last dozen units together.  A large source thus uses many tasks.  Equal input gives equal output.
    """
    open_units = materialised(
        units.withColumn("whole", F.floor("rate")).withColumn("chance", F.col("rate") - F.col("whole")).drop("rate")
        .withColumn("place", F.xxhash64("doc_id")))
    settled = []
    while not open_units.isEmpty():
        blocks = open_units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        dealt = (open_units.alias("u").join(blocks.alias("b"), F.col("u.source").eqNullSafe(F.col("b.source")))
                 .select("u.*", (F.col("blocks") == 1).alias("last"),
                         F.pmod(F.xxhash64("place", F.lit(len(settled))), F.col("blocks")).alias("block")))
        moved = materialised(dealt.groupBy("source", "block").applyInPandas(settle, dealt.schema)
                             .drop("last", "block"))
        done = F.col("chance").isin(0.0, 1.0)
        settled.append(moved.where(done))
        open_units = moved.where(~done)
    found = settled[0] if settled else open_units
    for more in settled[1:]:
        found = found.union(more)
    return found.select("doc_id", "source", "size", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """Per document, the words that the mix takes: doc_id, size, source_size, target, taken.

    ``docs`` needs doc_id, text and source.  Size is the number of words; a null text has none.
    Rows that share a doc_id are one unit and taken together.  Documents are taken whole, at most
    ``cap`` times.  A source without words has target 0 and keeps its documents once.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    units = materialised(sizes.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    targets = materialised(source_targets(units, weights, cap))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(cap)))).otherwise(1.0)
    rated = (units.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
             .select("u.*", rate.alias("rate")))
    copies = balanced_copies(rated)
    return (copies.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, with all their columns."""
    copies = mix_sources(docs).where(F.col("copies") > 0).select(F.col("doc_id").alias("id"), "copies")
    taken = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.id")))
    return taken.withColumn("each copy", F.explode(F.array_repeat(F.lit(1), F.col("c.copies").cast("int")))).select("d.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the words that a mix of their sources at weights 5, 2, 1 takes of each."""
    return mix_sources(table(spark, root, "documents"))
