"""Pack documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import in_slices, kept, table
from touchline.llm.tokens import WordIds
from touchline.session import new_run_dir

PIECES = "doc_id long, piece int, start long, length long, ids binary"
RANKED_TOGETHER = 2_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    ``docs`` needs doc_id and text; other columns are ignored.  ``end_id`` closes each document,
    so an empty or null text gives one piece of one id.  ``ids`` holds little-endian 32-bit ids.
    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    """
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        words = kept(tokenizer, lambda: WordIds(tokenizer))
        for batch in in_slices(batches, keep=tokenizer):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = words.of(text or "") + end
                rows += [(doc_id, piece, at // 4, (min(at + width, len(ids)) - at) // 4, ids[at:at + width])
                         for piece, at in enumerate(range(0, len(ids), width))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Unbounded knapsack by dynamic programming: how often each size is in the most valuable bin."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        found = best[room - sizes[:fitting]] + values[:fitting]
        at = int(found.argmax())
        if found[at] > best[room - 1]:
            best[room], last[room] = found[at], at
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= int(sizes[last[room]])
    return counts


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, step: float = 0.1) -> dict[tuple, float]:
    """Cover the demand for each size with bin patterns, by multiplicative weights.

    The linear program has a row for each size and a column for each way to fill a bin.  A row's
    weight falls exponentially as it is covered; the knapsack prices the columns under these
    weights, and the best one is used until it has covered ``step`` of one of its rows.
    """
    used: dict[tuple, float] = defaultdict(float)
    covered = np.zeros(len(sizes))
    sharpness = np.log(len(sizes) + 1) + 1
    while (open_rows := covered < 1).any():
        weights = np.where(open_rows, np.exp(-sharpness * covered), 0.0)
        pattern = best_pattern(sizes, weights / demand, capacity)
        rows = np.flatnonzero(pattern)
        amount = step * float((demand[rows] / pattern[rows]).min())
        covered[rows] += amount * pattern[rows] / demand[rows]
        used[tuple((int(i), int(pattern[i])) for i in rows)] += amount
    return used


class Sequences:
    """Bins that are filled alike are kept as one group, so the plan's size follows the number of
    different lengths and not the number of documents."""

    def __init__(self, capacity: int, counts: dict[int, int]):
        self.capacity, self.left, self.rank = capacity, dict(counts), defaultdict(int)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.any_group = np.zeros(capacity + 1, bool)
        self.opened = 0
        self.placed: list[tuple[int, int, int, int, int]] = []

    def keep(self, gap: int, first: int, n: int) -> None:
        self.groups[gap].append((first, n))
        self.any_group[gap] = True

    def put(self, length: int, first: int, n: int, gap: int) -> None:
        """One item of this length into each of n bins that have the same gap."""
        self.placed.append((length, self.rank[length], n, first, self.capacity - gap))
        self.rank[length] += n
        self.left[length] -= n

    def use_pattern(self, lengths_of_slots: list[list[int]], bins: int) -> None:
        parts = [(self.opened, bins, self.capacity)]
        self.opened += bins
        for lengths in lengths_of_slots:
            filled = []
            for first, n, gap in parts:
                for length in lengths:
                    if n and (k := min(n, self.left[length])):
                        self.put(length, first, k, gap)
                        filled.append((first, k, gap - length))
                        first, n = first + k, n - k
            parts = filled
        for first, n, gap in parts:
            self.keep(gap, first, n)

    def best_fit(self, length: int) -> None:
        """All items of this length that are left, each into the tightest gap that takes it."""
        while n := self.left[length]:
            gap = length + int(self.any_group[length:].argmax())
            if not self.any_group[gap]:
                bins = -(-n // (self.capacity // length))
                self.keep(self.capacity, self.opened, bins)
                self.opened += bins
                continue
            first, size = self.groups[gap].pop()
            k = min(n, size)
            self.put(length, first, k, gap)
            if k < size:
                self.groups[gap].append((first + k, size - k))
            self.any_group[gap] = bool(self.groups[gap])
            self.keep(gap - length, first, k)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the items of each length go: (length, first rank, items, first sequence, offset).

    Lengths above a sixteenth of the capacity are grouped into classes and packed by the rounded
    solution of the configuration linear program.  Classes are a little coarser than lengths, so
    the shortest place of each pattern stays open: the items meant for it, what rounding leaves
    and all shorter items go, longest first, into the tightest gap that takes them.
    """
    sequences, grain = Sequences(capacity, counts), max(1, capacity // 256)
    classes: dict[int, list[int]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        if length * 16 > capacity:
            classes[-(-length // grain)].append(length)
    if classes:
        sizes = np.array(sorted(classes))
        demand = np.array([sum(counts[x] for x in classes[s]) for s in sizes], float)
        patterns = fractional_patterns(sizes, demand, capacity // grain)
        left = demand.astype(int)
        for pattern, amount in sorted(patterns.items(), key=lambda x: (-x[1], x[0])):
            bins = min([round(amount), *(int(left[i]) // k for i, k in pattern)])
            if bins:
                slots = [classes[int(sizes[i])] for i, k in reversed(pattern) for _ in range(k)]
                sequences.use_pattern(slots[:-1], bins)
                for i, k in pattern:
                    left[i] -= bins * k
    for length in sorted(counts, reverse=True):
        sequences.best_fit(length)
    return sequences.placed


def pack(items: DataFrame, key: list[str], capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length`` of 1 to ``capacity``.

    Every row is placed, rows with equal keys too; the items of a sequence follow each other
    without gaps from offset 0.  Only the histogram of lengths, at most ``capacity`` numbers,
    reaches the driver; the plan made from it is as bounded and is joined to ranked items.
    Items of one length are ranked in many groups, so a common length does not fill one task.
    An empty table gives an empty result.

    Items are written to Parquet first, which packs token ids closely and lets the histogram leave them out.
    """
    spark, folder = items.sparkSession, new_run_dir(items.sparkSession, "packing")
    items.write.parquet(folder)
    items = spark.read.schema(items.schema).parquet(folder)
    counts = {row["length"]: row["count"] for row in items.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(counts, capacity),
                                 "length long, first_rank long, items long, first_sequence long, offset long")
    groups = 1 + sum(counts.values()) // RANKED_TOGETHER
    grouped = items.withColumn("rank_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (grouped.groupBy("length", "rank_group").count()
              .select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ranked_before")))
    ranked = (grouped.withColumn("rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(*key)) - 1)
              .join(before, ["length", "rank_group"]).withColumn("rank", F.col("rank") + F.col("ranked_before")))
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("items")))
            .select(*(ranked[c] for c in items.columns), (F.col("first_sequence") + at).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every document's token pieces with their ids and their places, so each sequence can be read off by offset."""
    return pack(token_pieces(docs, tokenizer), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 4096 tokens that hold all documents, each cut only if it is longer; ids as their CRC-32."""
    pieces = token_pieces(table(spark, root, "documents"), default_tokenizer())
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), ["doc_id", "piece"])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
