"""Find credentials in text: known patterns, and strings that pass as random."""

from __future__ import annotations

import re
from math import erfc, exp, log, log10, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import in_slices, materialised, table, utf8

KINDS = ("assign", "access", "hex", "random")
PATTERNS = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    (re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")
SHORTEST = 20
# Of truly random strings, one in 1,000 fails the randomness tests.
NOT_RANDOM = 0.001
# Encodings from the smallest alphabet to the largest; a string has the first that holds all of it.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/-_")
# How often a character of each class is followed by one of each class in ordinary strings.
CLASS_FOLLOWS = ((0.85, 0.05, 0.04, 0.06), (0.35, 0.55, 0.04, 0.06), (0.08, 0.07, 0.7, 0.15), (0.5, 0.2, 0.2, 0.1))
SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
STRING_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("p", pa.float64())])
FOUND = "doc_id long, spans array<struct<start:long,kind:int,end:long>>, strings array<struct<start:long,end:long,p:double>>"
BINS_PER_DECADE = 50


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """How often each small letter a to z follows each other one, over all texts (26 x 26)."""
    def count(batches):
        pairs = np.zeros(27 * 27, np.int64)
        for batch in in_slices(batches):
            for text in utf8(batch):
                letters = np.minimum(np.frombuffer(text, np.uint8) - np.uint8(97), 26).astype(np.int16)
                pairs += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_arrays([pa.array(range(27 * 27), pa.int32()), pa.array(pairs)], ["pair", "times"])

    pairs = np.zeros(27 * 27)
    for row in docs.select("text").mapInArrow(count, "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times")).collect():
        pairs[row["pair"]] = row["times"]
    return pairs.reshape(27, 27)[:26, :26]


def surprise_of_pairs(pairs: np.ndarray) -> np.ndarray:
    """Minus the log probability that one ASCII character follows another in ordinary strings.

    Words, identifiers, numbers and paths mostly stay in one class of characters.  Inside a word
    letters follow each other as in the texts; repeated characters and alphabetical order are
    ordinary too.
    """
    letters = (pairs.sum(axis=0) + 1) / (pairs.sum() + 26)
    follows = (pairs + 5 * letters) / (pairs.sum(axis=1, keepdims=True) + 5)
    in_word = 0.8 * follows + 0.2 * letters
    surprise = np.full((128, 128), np.inf)
    for before, chances in zip(CLASSES, CLASS_FOLLOWS, strict=True):
        for after, chance in zip(CLASSES, chances, strict=True):
            likely = np.full((len(before), len(after)), 1 / len(after))
            if len(after) == 26:
                likely[:] = in_word if len(before) == 26 and (before == after or after.islower()) else letters
            if before == after:
                likely = 0.9 * likely + 0.05 * np.eye(len(after)) + 0.05 * np.eye(len(after), k=1)
            surprise[np.ix_(list(before.encode()), list(after.encode()))] = -np.log(chance * likely)
    return surprise


def randomness(string: str, alphabet: str) -> float:
    """P-value of "drawn uniformly from the alphabet": three tests, combined.

    Chi-squared sees uneven use of the characters, the runs test sees how often neighbours change
    between the halves of the alphabet, and serial correlation sees neighbours that are close or far
    apart in it.  Each gives a standard normal number, and their squares are added.
    """
    size, n = len(alphabet), len(string)
    codes = np.array([alphabet.index(c) for c in string])
    uneven = (np.bincount(codes) ** 2).sum() * size / n - n
    spread = 2 / (9 * (size - 1))
    uniformity = max((max(uneven, 0) / (size - 1)) ** (1 / 3) - 1 + spread, 0) / sqrt(spread)
    upper = codes >= size / 2
    runs = ((upper[1:] != upper[:-1]).sum() - (n - 1) / 2) / (sqrt(n - 1) / 2)
    centred = (codes - (size - 1) / 2) / sqrt((size ** 2 - 1) / 12)
    serial = (centred[1:] * centred[:-1]).sum() / sqrt(n - 1)
    total = float(uniformity ** 2 + runs ** 2 + serial ** 2)
    return erfc(sqrt(total / 2)) + sqrt(2 * total / pi) * exp(-total / 2)


def ordinary_likelihood(string: str, surprise: np.ndarray) -> float:
    """P-value of "this is an ordinary string", small if part of it looks drawn at random.

    The likelihood of an ordinary string over that of uniform draws from its encoding bounds the
    p-value at any length.  It is taken for the part of SHORTEST or more characters where it is
    smallest, so a path before a key does not hide it, times the number of parts and encodings that
    could have been chosen.  The part must also pass the randomness tests for its encoding: a gene
    sequence or a counter is unlike words, and no secret either.
    """
    alphabet = next(alphabet for alphabet in ENCODINGS if set(alphabet).issuperset(string))
    codes = np.frombuffer(string.encode(), np.uint8)
    gain = np.concatenate([[0.0], np.cumsum(surprise[codes[:-1], codes[1:]] - log(len(alphabet)))])
    least = SHORTEST - 1
    rises = gain[least:] - np.minimum.accumulate(gain[:len(gain) - least])
    choices = len(ENCODINGS) * len(rises) * (len(rises) + 1) / 2
    p = min(max(choices * exp(-min(float(rises.max()), 700.0)), 1e-300), 1.0)
    end = int(rises.argmax()) + least
    start = int(gain[:end - least + 1].argmin())
    return p if p < 1 and randomness(string[start:end + 1], alphabet) >= NOT_RANDOM else 1.0


def scan_text(text: str, surprise: np.ndarray) -> tuple[list[dict], list[dict]]:
    """Pattern matches, and the other strings with their p-values; positions are code points."""
    spans = []
    for kind, (pattern, group, least) in enumerate(PATTERNS):
        if kind or "=" in text or ":" in text:
            spans += [{"start": found.start(), "kind": kind, "end": found.end()}
                      for found in pattern.finditer(text) if len(found[group]) >= least]
    strings = []
    for found in STRING.finditer(text):
        start, end = found.span()
        if not any(start < span["end"] and span["start"] < end for span in spans):
            strings.append({"start": start, "end": end, "p": ordinary_likelihood(found[0], surprise)})
    return spans, strings


def is_random(p, length, mean_length: float, threshold: float):
    """Whether a string, or a column of them, passes with its length as weight."""
    return p * mean_length / length <= threshold


def discovery_threshold(strings: DataFrame, rate: float) -> tuple[float, float]:
    """Mean length, and the largest weighted p-value that keeps false discoveries below ``rate``.

    A p-value is divided by the string's length over the mean length, then all strings of all
    documents are judged together (Benjamini-Hochberg with weights).  The driver gets a histogram
    of the logarithms, whose size is bounded.
    """
    total, length = strings.agg(F.count(F.lit(1)), F.avg("length")).first()
    if not total:
        return 1.0, 0.0
    bins = (strings.select(F.floor(-F.log10(F.col("p") * length / F.col("length")) * BINS_PER_DECADE).alias("bin"))
            .groupBy("bin").count().orderBy(F.desc("bin")).collect())
    threshold, found = 0.0, 0
    for row in bins:
        found += row["count"]
        if -row["bin"] / BINS_PER_DECADE <= log10(rate * found / total):
            threshold = 10 ** (-row["bin"] / BINS_PER_DECADE)
    return length, threshold


def scanned(docs: DataFrame, surprise: np.ndarray) -> DataFrame:
    """doc_id, ``spans`` of the patterns and other ``strings`` with their p-values."""
    def scan(batches):
        for batch in in_slices(batches):
            found = [scan_text(text or "", surprise) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.list_(SPAN)),
                 pa.array([x[1] for x in found], pa.list_(STRING_SPAN))], ["doc_id", "spans", "strings"])

    return materialised(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND))


def string_threshold(found: DataFrame, rate: float) -> tuple[float, float]:
    strings = found.select(F.inline("strings")).select("p", (F.col("end") - F.col("start")).alias("length"))
    return discovery_threshold(strings, rate)


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """doc_id and ``spans`` of every row: start, kind (its number in KINDS) and end, in order.

    Matches of the patterns are always reported.  Strings of 20 or more characters that overlap
    none of them are added as kind "random" if they look drawn at random next to the texts' words; ``rate`` bounds the
    expected share of ordinary strings among those.  A null or empty text has no spans.
    """
    found = scanned(docs, surprise_of_pairs(letter_pairs(docs)))
    length, threshold = string_threshold(found, rate)
    random = F.transform(F.filter("strings", lambda s: is_random(s.p, s.end - s.start, length, threshold)),
                         lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index("random")).alias("kind"), s.end.alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("spans", random)).alias("spans"))


def as_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")


def number_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of secrets of each pattern and all spans as kind:start:end."""
    known = F.filter("spans", lambda s: s.kind < len(PATTERNS))
    count = [number_of(kind).alias(f"n_{KINDS[kind]}") for kind in range(len(PATTERNS))]
    return find_secrets(table(spark, root, "documents")).select(
        "doc_id", *count, F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, mask: str = "<secret>", rate: float = 0.01) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; all columns and rows stay.

    The texts are scanned once more with the threshold of the first scan, which is cheaper than
    moving them to where their spans are.
    """
    surprise = surprise_of_pairs(letter_pairs(docs))
    length, threshold = string_threshold(scanned(docs, surprise), rate)

    def cut(text: str | None) -> str | None:
        if not text:
            return text
        spans, strings = scan_text(text, surprise)
        spans += [found for found in strings if is_random(found["p"], found["end"] - found["start"], length, threshold)]
        kept, at = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= at:
                kept += [text[at:span["start"]], mask]
            at = max(at, span["end"])
        return "".join([*kept, text[at:]])

    def clean(batches):
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(cut, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
