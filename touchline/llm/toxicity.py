"""Score texts for toxicity after learning from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass
from math import exp
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import held_out, in_slices, materialised, table, utf8

TOXIC_EXAMPLES = 2_500
UNLABELLED_EXAMPLES = 7_500
STEMS = (4, 5)
CACHED_WORDS = 500_000
# ASCII letters in lower case and all bytes of other letters; anything else separates words.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i > 127 else 32 for i in range(256))


def words_of(text: bytes) -> set[bytes]:
    return set(text.translate(LETTERS).split())


def features_of(word: bytes) -> list[int]:
    """Hashes of the word and of its first letters, which inflected forms share."""
    return [crc32(word), *(crc32(word[:size], size) for size in STEMS if len(word) > size)]


@dataclass
class ToxicityModel:
    """A linear classifier over which words occur; most words have no weight."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        weights, bias = self.weights, self.bias

        class WordWeights(dict):
            def __missing__(self, word: bytes) -> float:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                weight = self[word] = sum(weights.get(feature, 0.0) for feature in features_of(word))
                return weight

        weight_of = WordWeights().__getitem__

        def score(text: bytes) -> float:
            margin = bias + sum(map(weight_of, words_of(text)))
            return 1 / (1 + exp(-min(max(margin, -30), 30)))
        return score


UNTRAINED = ToxicityModel({}, -30.0)


def examples(docs: DataFrame) -> DataFrame:
    """Column ``toxic`` of the documents, with the features of all their words as 32-bit numbers."""
    def scan(batches):
        for batch in in_slices(batches):
            found = [np.array([x for word in words_of(text) for x in features_of(word)], "<u4").tobytes() for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "words"])

    return docs.select("toxic", "text").mapInArrow(scan, "toxic boolean, words binary")


def telling_features(rows: DataFrame, toxic: int, other: int, prior: float) -> np.ndarray:
    """Features that toxic examples hold over three times as often as clean text does.

    A share ``prior`` of the unlabelled text is toxic too, so what that part holds is taken off its
    count to estimate clean text.  The toxic examples must also differ significantly from the
    unlabelled ones, which rules out chance at any prior.
    """
    def count(batches):
        held = {True: [], False: []}
        for batch in batches:
            for is_toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist(), strict=True):
                held[is_toxic].append(np.unique(np.frombuffer(words, "<u4")))
        for is_toxic, found in held.items():
            names, times = np.unique(np.concatenate([np.zeros(0, "<u4"), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(times * is_toxic, pa.int64()),
                                              pa.array(times * (not is_toxic), pa.int64())], ["feature", "toxic", "other"])

    expected = (F.col("other") + 1) * toxic / (other + 1)
    if_clean = (expected - prior * F.col("toxic")) / (1 - prior)
    found = (rows.mapInArrow(count, "feature long, toxic long, other long").groupBy("feature")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= 3) & (F.col("toxic") > 3 * if_clean) & (F.col("toxic") - expected > 5 * F.sqrt(expected))))
    return np.array(sorted(row["feature"] for row in found.select("feature").collect()), np.int64)


def fit(names: np.ndarray, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400,
        rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    Of the unlabelled texts a share ``prior`` is toxic, so their loss as clean texts is reduced by
    what toxic examples would add.  When that estimate falls below zero the model has begun to
    learn the toxic examples by heart, and the step undoes it.  Each example holds some of ``names``,
    which are sorted.
    """
    rows = toxic + unlabelled
    flat = np.searchsorted(names, np.concatenate(rows))
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    is_toxic = np.arange(len(rows)) < len(toxic)
    share = np.where(is_toxic, 1 / len(toxic), 1 / max(len(unlabelled), 1))
    theta = np.zeros(len(names) + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = theta[-1] + np.bincount(owner, theta[flat], len(rows))
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        odds = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        if clean_risk >= 0:
            slope = share * np.where(is_toxic, -prior, odds)
        else:
            slope = share * np.where(is_toxic, prior * odds, -odds)
        gradient = np.append(np.bincount(flat, slope[owner], len(names)), slope.sum()) + decay * np.append(theta[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(names.tolist(), theta[:-1].tolist(), strict=True)), float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents outside the held-out fifth.

    ``labels``: doc_id and toxic (1, 0 or null).  About TOXIC_EXAMPLES confirmed toxic documents and
    UNLABELLED_EXAMPLES of all are drawn by a hash of the id; the class prior is the toxic share of
    the labelled ones, or a half if none is labelled clean.  Without toxic examples every text scores 0.
    """
    marks = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = marks.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not count[1]:
        return UNTRAINED
    learned = docs.where(~held_out("doc_id")).select(F.col("doc_id").cast("long"), "text")
    all_docs = max(learned.count(), 1)

    def drawn(share: float, seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000)

    toxic_ids = marks.where((F.col("toxic") == 1) & drawn(TOXIC_EXAMPLES / count[1], 1)).select("doc_id")
    confirmed = learned.join(toxic_ids, "doc_id", "left_semi").withColumn("toxic", F.lit(True))
    unlabelled = learned.where(drawn(UNLABELLED_EXAMPLES / all_docs, 2)).withColumn("toxic", F.lit(False))
    rows = materialised(examples(confirmed.union(unlabelled)))
    size = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if not size.get(True):
        return UNTRAINED
    prior = max(count[1] / count[0], 1e-3) if count[1] < count[0] else 0.5
    names = telling_features(rows, size[True], size.get(False, 0), prior)

    def known(batches):
        for batch in batches:
            words = [np.frombuffer(words, "<u4").astype(np.int64) for words in batch.column("words").to_pylist()]
            found = [row[np.isin(row, names)].tobytes() for row in words]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "words"])

    found = {True: [], False: []}
    for row in rows.mapInArrow(known, rows.schema).collect():
        found[row["toxic"]].append(np.frombuffer(row["words"], np.int64))
    return fit(names, found[True], found[False], prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` of every row, by its text alone; a null text counts as empty."""
    def scan(batches):
        scored = model.scorer()
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([scored(text) for text in utf8(batch)], pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    def scan(batches):
        scored = model.scorer()
        for batch in in_slices(batches):
            yield batch.filter(pa.array([scored(text) < limit for text in utf8(batch)], pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether the model was kept from seeing it."""
    docs = table(spark, root, "documents")
    scored = score(docs, train(docs, table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
