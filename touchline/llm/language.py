"""Identify the language of texts with a string kernel."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import added_up, held_out, in_slices, materialised, table

GRAMS = 1 << 14
LONGEST_GRAM = 4
EXAMPLES_PER_LANGUAGE = 1_500
LANDMARKS_PER_LANGUAGE = 24
UNKNOWN = "und"
# Digits, punctuation and control characters say nothing about the language.
MARKS = bytes(i if 97 <= i <= 122 or i > 127 else 32 for i in range(256))


def mark_grams(text: str, row: np.ndarray) -> None:
    """Set the entries of all n-grams of 1 to 4 bytes that occur in the text."""
    raw = b" ".join(text.lower().encode(errors="replace").translate(MARKS).split())
    gram = bytes_ = np.frombuffer(b" " + raw + b" ", np.uint8).astype(np.uint32)
    for size in range(1, LONGEST_GRAM + 1):
        row[(gram * np.uint32(2654435761) + np.uint32(size * 0x1F123BB5 & 0xFFFFFFFF)) >> np.uint32(18)] = 1
        gram = (gram[:-1] << np.uint32(8)) | bytes_[size:]


def presence(texts: list[str]) -> np.ndarray:
    """For each text, which n-grams occur."""
    rows = np.zeros((len(texts), GRAMS), np.uint8)
    for text, row in zip(texts, rows, strict=True):
        mark_grams(text, row)
    return rows


def of_unit_length(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True, dtype=np.float32))


def unpacked(grams: list[bytes]) -> np.ndarray:
    """Rows of unit length from n-grams kept as single bits."""
    return of_unit_length(np.unpackbits(np.frombuffer(b"".join(grams), np.uint8).reshape(-1, GRAMS // 8), axis=1))


@dataclass
class LanguageModel:
    """For each language a column with a weight for every n-gram: its landmarks, times their weights."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        found = of_unit_length(presence(texts)) @ self.weights
        best = found.argmax(axis=1)
        lettered = [any(map(str.isalpha, text)) for text in texts]
        return ([self.languages[i] if some else UNKNOWN for i, some in zip(best, lettered, strict=True)],
                [float(min(max(row[i], 0), 1)) if some else 0.0 for row, i, some in zip(found, best, lettered, strict=True)])


def fit(landmarks: np.ndarray, languages: list[str], squares: np.ndarray, sums: np.ndarray, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, in the span of the landmarks (Nystroem).

    ``squares`` has the weighted products of the examples' kernels with all pairs of landmarks, and
    ``sums`` the weighted kernels of each language's examples, a column for each.
    """
    among = (landmarks @ landmarks.T).astype(float)
    system = squares + ridge * among + 1e-8 * np.eye(len(landmarks))
    return LanguageModel(languages, landmarks.T @ np.linalg.solve(system, sums).astype(np.float32))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from text and lang of documents outside the held-out fifth.

    About EXAMPLES_PER_LANGUAGE texts of each language are drawn by a hash of the id; the first ones
    by id are its landmarks.  Rows without a language or without a letter are no examples.  The
    driver gets the landmarks and one number for each pair of them, however many examples there are.
    """
    learned = docs.where(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select("doc_id", "lang", "text")
    rates = F.broadcast(learned.groupBy("lang").agg((EXAMPLES_PER_LANGUAGE / F.count(F.lit(1)) * 1_000_000).alias("rate")))
    drawn = learned.join(rates, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("rate"))

    def grams(batches):
        for batch in in_slices(batches):
            packed = np.packbits(presence(batch.column("text").to_pylist()), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array([row.tobytes() for row in packed], pa.binary())],
                                             ["doc_id", "lang", "grams"])

    examples = materialised(drawn.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(grams, "doc_id long, lang string, grams binary"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("doc_id", "grams"))
    chosen = [bytes(row["grams"]) for row in examples.withColumn("place", place).where(F.col("place") <= LANDMARKS_PER_LANGUAGE)
              .orderBy("lang", "place").collect()]
    if not chosen:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))

    counts = dict(examples.groupBy("lang").count().collect())
    languages = sorted(counts)

    def equations(batches):
        landmarks = unpacked(chosen)
        found = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in in_slices(batches):
            if batch.num_rows:
                kernels = (unpacked(batch.column("grams").to_pylist()) @ landmarks.T).astype(float)
                known = batch.column("lang").to_pylist()
                # Each language counts alike, however many examples it has.
                weighted = kernels / np.array([[counts[lang] * len(languages)] for lang in known])
                found[:, :len(landmarks)] += kernels.T @ weighted
                found[:, len(landmarks):] += weighted.T @ np.array([[lang == other for other in languages] for lang in known], float)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["part"])

    sums = added_up(examples.select("lang", "grams").mapInArrow(equations, "part binary"), np.float64).reshape(len(chosen), -1)
    return fit(unpacked(chosen), languages, sums[:, :len(chosen)], sums[:, len(chosen):])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row; "und" with score 0 if a text is null or has no letter."""
    def scan(batches):
        for batch in in_slices(batches, 64):
            languages, scores = model.predict([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, and whether the model was kept from seeing it."""
    docs = table(spark, root, "documents")
    return identify(docs, train(docs)).withColumn("held_out", held_out("doc_id"))
