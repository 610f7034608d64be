"""Find passages that repeat themselves back to back, such as stuck generators and pasted lines, and collapse them."""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import in_slices, utf8

TIMES = 4
SHORTEST = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
BASE = np.uint64(0x9E3779B97F4A7C15)


def has_repeats(words: list[bytes], length: int) -> bool:
    """False if no ``length`` words in a row occur twice; it may be wrong the other way."""
    if len(words) <= length:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count, grams = len(words) - length + 1, np.zeros(1, np.uint64)
    for at in range(length):
        grams = grams * BASE + hashes[at:at + count]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in sorted order, and how many words each shares with the next.

    Suffixes are ranked by their first 1, 2, 4, ... words until all differ.
    """
    count, ranks, depth = len(words), [words], 1
    while ranks[-1].max() + 1 < count:
        rank = ranks[-1].astype(np.int64)
        behind = np.zeros(count, np.int64)
        behind[:-depth] = rank[depth:] + 1
        ranks.append(np.unique(rank * (count + 1) + behind, return_inverse=True)[1].ravel().astype(np.int32))
        depth *= 2
    order = np.argsort(ranks[-1])
    left, right, shared = order[:-1], order[1:], np.zeros(count - 1, np.int64)
    for level in reversed(range(len(ranks))):
        inside = np.flatnonzero(np.maximum(left, right) + shared < count)
        rank = ranks[level]
        same = inside[rank[left[inside] + shared[inside]] == rank[right[inside] + shared[inside]]]
        shared[same] += 1 << level
    return order, shared


def find_runs(words: np.ndarray, times: int = TIMES, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order; ``words`` are numbers from 0 without gaps.

    Neighbouring suffixes are united from the longest shared prefix to the shortest, as Kruskal's
    algorithm takes edges, and each class keeps its positions in order.  Two positions that become
    neighbours in a class share exactly the present length.  If they lie no farther apart than a
    part of it, the words from the first one on repeat with their distance as period.  A smaller
    period would have put a third position between them earlier, and the word before tells whether
    the run begins here, so each run is found once.
    """
    order, shared = suffix_order(words)
    edges = np.flatnonzero(shared >= shortest - shortest // times)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    runs = []
    for left, right, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist(), strict=True):
        large, small = classes.setdefault(left, [left]), classes.setdefault(right, [right])
        if len(large) < len(small):
            large, small = small, large
        for position, following in zip(small, [*small[1:], len(words)], strict=True):
            place = bisect(large, position)
            for other in large[max(place - 1, 0):place + 1]:
                start, period = min(position, other), abs(position - other)
                if (period * (times - 1) <= length and length + period >= shortest
                        and classes[other] is not small and other < following
                        and (start == 0 or words[start - 1] != words[start - 1 + period])):
                    runs.append((start, length + period, period))
            large.insert(place, position)
        for position in small:
            classes[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: bytes, times: int, shortest: int) -> tuple[list[dict], bytes]:
    """The runs of a text, and its words without repetitions."""
    words = text.split()
    if not has_repeats(words, shortest - shortest // times):
        return [], b" ".join(words)
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int32), times, shortest)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    kept = [words[at] for at in np.flatnonzero(~dropped).tolist()] if runs else words
    return [{"start": start, "length": length, "period": period} for start, length, period in runs], b" ".join(kept)


def collapse_runs(docs: DataFrame, times: int = TIMES, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words) and ``collapsed``, the text without repetitions.

    A run is a stretch of words that repeats with some smallest period, at least ``times`` times
    and over at least ``shortest`` words, and that no neighbouring word continues.  Every word of a
    run after its first period is dropped.  Words are runs of characters other than ASCII white
    space, and the words left are joined by single spaces.  Rows are judged one by one: repeated
    rows give repeated results, a null or empty text has no runs and becomes empty, and other
    columns are not read.
    """
    def scan(batches):
        for batch in in_slices(batches):
            found = [collapse(text, times, shortest) for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([runs for runs, _ in found], pa.list_(RUN)),
                 pa.array([text for _, text in found], pa.binary())], ["doc_id", "runs", "collapsed"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = (F.col("longest").getField(name) for name in ("length", "start", "period"))
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
