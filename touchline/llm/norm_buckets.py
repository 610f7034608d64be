"""Exact search for the largest inner products with vectors in buckets of similar length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table
from touchline.llm.vectors import Best, Search, search_in_blocks, usable

BUCKET = 256
STEEP = 0.7


def bucket_index(vectors: np.ndarray) -> Search:
    """Buckets that find the vectors with the largest inner products, of equal ones those that come first.

    For whole numbers.  Buckets are visited from the longest vectors on.  In each one a query needs a
    certain cosine to beat what it has: the product to beat over its own length and the bucket's.
    Above 1 the bucket is skipped.  A high threshold prunes by coordinate: where the query is
    largest, a vector at so small an angle must be similar.  A low one prunes by length: only
    vectors long enough for any angle are compared.  Products of the survivors decide.
    """
    count = len(vectors)
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")

    def search(queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        asked_lengths = np.sqrt((queries ** 2).sum(axis=1))
        focus = np.abs(queries).argmax(axis=1)
        at_focus = np.arccos(np.clip(queries[np.arange(len(queries)), focus] / np.maximum(asked_lengths, 1e-300), -1, 1))
        # One number orders by product, then by place; it stays a whole number below 2^53.
        best = Best(len(queries), wanted)
        for start in range(0, count, BUCKET):
            bucket = order[start:start + BUCKET]
            longest = lengths[bucket[0]]
            beat = np.floor(best.floor() / count)
            cosine = (beat - 0.5) / np.maximum(asked_lengths * longest, 1e-300)
            alive = np.flatnonzero((cosine <= 1) | (beat <= 0))
            steep = (cosine[alive] > STEEP) & (beat[alive] > 0)
            by_length = alive[~steep]
            if len(by_length):
                least = np.where(beat[by_length] > 0, (beat[by_length] - 0.5) / np.maximum(asked_lengths[by_length], 1e-300), 0)
                long_enough = bucket[:int((lengths[bucket] >= least.min()).sum())]
                if len(long_enough):
                    best.offer(by_length, queries[by_length] @ vectors[long_enough].T * count - long_enough, long_enough)
            by_angle = alive[steep]
            if len(by_angle):
                slack = np.arccos(np.minimum(cosine[by_angle], 1)) + 1e-7
                low, high = np.cos(np.minimum(at_focus[by_angle] + slack, np.pi)), np.cos(np.maximum(at_focus[by_angle] - slack, 0))
                unit = (vectors[bucket] / np.maximum(lengths[bucket, None], 1e-300)).T[focus[by_angle]]
                row, column = np.nonzero((unit >= low[:, None] - 1e-9) & (unit <= high[:, None] + 1e-9))
                keys = np.full(unit.shape, -np.inf)
                keys[row, column] = (queries[by_angle[row]] * vectors[bucket[column]]).sum(axis=1) * count - bucket[column]
                best.offer(by_angle, keys, bucket)
        return best.hits()

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, wanted: int = 5) -> DataFrame:
    """Each query's other vectors with the largest inner product: query_id, rank, vec_id, score (long).

    Both tables need vec_id and vector, an array of whole numbers.  A vector that is null, empty or
    holds a null takes no part; a zero vector does.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
                .where(usable("vector")))

    found = search_in_blocks(cleaned(vectors), cleaned(queries), wanted, bucket_index)
    return found.withColumn("score", F.col("score").cast("long"))


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest products of every embedding whose id is divisible by 50, at 256 steps a unit."""
    rows = table(spark, root, "embeddings").where(usable("embedding"))
    steps = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return largest_products(steps, steps.where(F.col("vec_id") % 50 == 0))
