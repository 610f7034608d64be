"""Remove passages that an earlier document, or the same one, already holds."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import in_slices, materialised, table, utf8
from touchline.llm.periodic_runs import suffix_order

WINDOW = 20
PREFIX = 5
GROUP = 20_000
CROWD = 20_000
SENT_TOGETHER = 100_000

IS_WORD = np.array([byte not in b" \t\n\r\x0b\x0c" for byte in range(256)])
BASE = 0x9E3779B97F4A7C15 | 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that small differences reach the high ones."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes:
    """Hashes of all words of a text from running sums over its bytes, without splitting it."""

    def __init__(self):
        self.grow(1 << 14)

    def grow(self, size: int) -> None:
        one = np.ones(1, np.uint64)
        with np.errstate(over="ignore"):
            self.powers = np.concatenate([one, np.cumprod(np.full(size, BASE, np.uint64))])
            self.inverse = np.concatenate([one, np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))])

    def of(self, text: bytes) -> np.ndarray:
        raw = np.frombuffer(text, np.uint8)
        if len(raw) >= len(self.powers):
            self.grow(2 * len(raw))
        inside = np.concatenate([[False], IS_WORD[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * self.powers[:len(raw)])])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def window_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a prefix code: first window, number of windows, code, its occurrences.

    A window's code is the smallest hash of the PREFIX-word sequences in it.  Windows with the same
    words have the same code, and neighbours mostly share theirs.  Where the code's words occur more
    than once in a run, a window may be repeated within it.
    """
    count, width = len(words) - window + 1, window - PREFIX + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    grams = np.zeros(len(words) - PREFIX + 1, np.uint64)
    for i in range(PREFIX):
        grams = grams * np.uint64(BASE) + words[i:i + len(grams)]
    grams = mixed(grams)
    least, done = grams, 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    runs = np.diff(np.append(starts, count))
    spans = runs + width - 1
    begins = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(starts - begins, spans)
    times = np.add.reduceat(grams[inside] == np.repeat(least[starts], spans), begins, dtype=np.int64)
    return starts, runs, least[starts].view(np.int64), times


def coded_runs(docs: DataFrame, window: int) -> DataFrame:
    def scan(batches):
        hashes = WordHashes()
        for batch in in_slices(batches):
            found = [window_runs(hashes.of(text), window) for text in utf8(batch)]
            owner = np.repeat(np.arange(len(found)), [len(runs[0]) for runs in found])
            columns = [np.concatenate(column) for column in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int32())], ["doc_id", "start", "n", "code", "times"])

    return docs.mapInArrow(scan, "doc_id long, start int, n int, code long, times int")


def passages(docs: DataFrame, runs: DataFrame, window: int, trees: int) -> DataFrame:
    """The words of each run of windows, one space apart, and the tree that they belong to.

    Runs of a crowded code are cut into single windows, dealt out by all their words.  A task sends
    each distinct passage once, with the first place that holds it, so copies cost little.
    """
    def cut(batches):
        first: dict[tuple[int, bytes], tuple[int, int]] = {}

        def sent() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array([tree for tree, _ in first], pa.int64()), pa.array([passage for _, passage in first], pa.binary()),
                 pa.array([place[0] for place in first.values()], pa.int64()), pa.array([place[1] for place in first.values()], pa.int32())],
                ["tree", "passage", "doc_id", "start"])
            first.clear()
            return rows

        for batch in in_slices(batches, 128):
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), utf8(batch), batch.column("runs").to_pylist(), strict=True):
                words = text.split() if found else []
                for run in found or ():
                    start, n = run["start"], run["n"]
                    for at in range(start, start + n) if run["crowded"] else (start,):
                        passage = b" ".join(words[at:at + window if run["crowded"] else start + n + window - 1])
                        key = (crc32(passage) if run["crowded"] else run["code"]) % trees, passage
                        first[key] = min(first.get(key, (doc_id, at)), (doc_id, at))
            if len(first) >= SENT_TOGETHER:
                yield sent()
        yield sent()

    return docs.join(runs.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, "tree long, passage binary, doc_id long, start int")


def first_in_tree(group: pa.Table, window: int) -> pa.Table:
    """Runs of windows whose words occur nowhere earlier in this group of passages.

    The suffix tree of the passages is kept as its leaves in order, with the number of words that
    neighbours share.  Leaves between which it never falls below a window lie under one inner node
    of that depth.  Such a node is a repeat, and its first leaf is the original.  Each passage ends
    with a mark of its own, so nothing is shared across passages.
    """
    words, sizes = [], []
    for number, passage in enumerate(group.column("passage").to_pylist()):
        found = passage.split(b" ")
        words += [*found, number]
        sizes.append(len(found))
    order, shared = suffix_order(pd.factorize(np.array(words, object))[0].astype(np.int32))
    node = np.empty(len(words), np.int64)
    node[order] = np.concatenate([[0], np.cumsum(shared < window)])
    sizes = np.array(sizes)
    begins = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - window + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    leaf = node[begins[owner] + within]
    doc_id, start = group.column("doc_id").to_numpy()[owner], group.column("start").to_numpy()[owner] + within
    order = np.lexsort((start, doc_id, leaf))
    first = order[np.concatenate([[True], leaf[order][1:] != leaf[order][:-1]])]
    first = first[np.lexsort((start[first], doc_id[first]))]
    doc_id, start = doc_id[first], start[first]
    new = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + 1)]))
    return pa.table({"doc_id": doc_id[new], "start": pa.array(start[new], pa.int32()),
                     "n": pa.array(np.diff(np.append(new, len(first))), pa.int32())})


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, where windows occur that may be repeats (``runs``) and which of them are originals (``firsts``).

    Suffixes are dealt out by prefix codes, and codes that occur once are done with.  The passages of
    the others go to suffix trees of bounded size.  Where very many passages share a code, the
    prefix is lengthened to the whole window.
    """
    coded = coded_runs(docs, window)
    several = (coded.groupBy("code").agg(F.count(F.lit(1)).alias("runs"), F.max("times").alias("times"))
               .where((F.col("runs") > 1) | (F.col("times") > 1)).select("code", (F.col("runs") > CROWD).alias("crowded")))
    runs = materialised(coded.join(several, "code").groupBy("doc_id")
                        .agg(F.collect_list(F.struct("start", "n", "code", "crowded")).alias("runs")))
    trees = 1 + (runs.agg(F.sum(F.size("runs"))).first()[0] or 0) // GROUP
    firsts = (passages(docs, runs, window, trees).groupBy("tree")
              .applyInArrow(lambda group: first_in_tree(group, window), "doc_id long, start int, n int")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("firsts")))
    return runs.join(firsts, "doc_id", "left")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id (long), n_words, n_removed and ``kept``, the words left, one space apart.

    A word goes if some window of ``window`` words around it also starts earlier: in a document with
    a smaller id, or before it in the same one.  Windows are judged on the whole input.  Words are
    runs of characters other than ASCII white space; a null text has none.  Rows without a doc_id
    are compared with nothing and kept whole.
    """
    # Plain columns: both joins then read the same shuffle of the texts.
    docs = docs.select("doc_id", "text")
    named, nameless = docs.where(F.col("doc_id").isNotNull()), docs.where(F.col("doc_id").isNull())
    repeats = repeated_windows(named, window)

    def cut(batches):
        for batch in in_slices(batches):
            rows = []
            for text, runs, firsts in zip(utf8(batch), batch.column("runs").to_pylist(), batch.column("firsts").to_pylist(), strict=True):
                words, removed = text.split(), 0
                if runs:
                    repeated = np.zeros(len(words) + 1, np.int32)
                    for found, value in ((runs, 1), (firsts or [], 0)):
                        for run in found:
                            repeated[run["start"]:run["start"] + run["n"]] = value
                    covered = np.cumsum(repeated)
                    covered[window:] -= covered[:-window].copy()
                    kept = covered[:len(words)] == 0
                    removed = len(words) - int(kept.sum())
                    rows.append((len(words), removed, b" ".join([word for word, keep in zip(words, kept.tolist(), strict=True) if keep])))
                else:
                    rows.append((len(words), 0, b" ".join(words)))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    found = named.join(repeats.hint("shuffle_hash"), "doc_id", "left")
    alone = nameless.join(repeats.limit(0), "doc_id", "left")
    return found.union(alone).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words and removed words at windows of 20, and a digest of the text that is left."""
    found = remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
