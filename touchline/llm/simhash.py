"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations, repeat
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm.common import in_slices, materialised, table, utf8
from touchline.operators.graph import connected_components

BITS = 64
SEED = 42
CROWD = 32
PIVOTS = [pivot - (1 << 63) for pivot in map(Random(BITS).getrandbits, repeat(BITS, 16))]


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and 64-bit fingerprint of every row; a null text counts as empty.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    def scan(batches):
        for batch in in_slices(batches):
            found = [fingerprint(text, shingle) for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kept = docs.select(F.col("doc_id").cast("long"), "text")
    return kept.mapInArrow(scan, "doc_id long, fingerprint long")


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def shared_blocks(value: Column, max_bits: int) -> Column:
    """Keys of which fingerprints within ``max_bits`` share one at least.

    Of max_bits + 2 blocks of bits, two stay the same; every two blocks make a key.
    """
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int).tolist()
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(blocks, 2))))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (columns fingerprint, id) that connect all within ``max_bits``.

    Fingerprints with a common key are compared by their table of distances to the pivots: by the
    triangle inequality no distance of a linked pair differs by more than ``max_bits``.  Survivors
    are verified bit by bit.  Where more than CROWD fingerprints share a key, as among thousands of
    slightly edited copies, pairs would grow with the square.  There each one is listed under all
    values within half of ``max_bits``; those listed together lie within ``max_bits`` of each other,
    linked ones always meet, and one link from each to the smallest connects them.
    """
    keyed = prints.select("id", "fingerprint", F.explode(shared_blocks(F.col("fingerprint"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").count().where(F.col("count") > 1)
    shared = materialised(keyed.join(sizes, "key"))
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).alias(f"p{i}") for i, pivot in enumerate(PIVOTS)]
    few = shared.where(F.col("count") <= CROWD).select("key", "id", "fingerprint", *distances)
    near = F.lit(True)
    for i in range(len(PIVOTS)):
        near &= F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) <= max_bits
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    pairs = (few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & near & close)
             .select(F.col("b.id").alias("src"), F.col("a.id").alias("dst")))
    flips = [sum(1 << bit for bit in flipped) for n in range(max_bits // 2 + 1) for flipped in combinations(range(BITS), n)]
    around = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(signed(mask))) for mask in flips)))
    crowds = (shared.where(F.col("count") > CROWD).select("id", "fingerprint").distinct()
              .select("id", around.alias("centre")).groupBy("centre").agg(F.collect_list("id").alias("ids"))
              .where(F.size("ids") > 1)
              .select(F.explode("ids").alias("src"), F.array_min("ids").alias("dst")).where("src != dst"))
    return pairs.union(crowds).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and ``component_id``, the smallest doc_id that links lead to.

    Fingerprints link at ``max_bits`` or fewer differing bits, an even number.  Equal fingerprints
    are one vertex, however many documents share them.  Texts without words share fingerprint 0.
    Rows with a null doc_id are kept; they never name a component.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    found = materialised(fingerprints(docs, shingle))
    distinct = materialised(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    known = distinct.where(F.col("id").isNotNull())
    labels = connected_components(docs.sparkSession, known.select("id"), links(known, max_bits))
    components = distinct.join(labels, "id", "left").select("fingerprint", F.col("label").alias("component_id"))
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id, with all its columns.

    Of rows that share a doc_id one stays.  Rows without a doc_id are not compared and stay.
    """
    found = materialised(near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle, max_bits))
    kept = docs.join(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "doc_id", "left_anti")
    again = materialised(found.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id"))
    if not again.isEmpty():
        kept = kept.join(again, "doc_id", "left_anti").union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
