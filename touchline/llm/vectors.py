"""Search all vectors for the partners of a stated set of queries, shard by shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import in_slices, materialised

SHARD = 8_192
QUERY_BLOCK = 262_144
QUERIES_AT_ONCE = 8_192
UNIT = ["length", "shard", "block"]

# (queries, wanted) -> (query index, vector index) of hits
Search = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
# Makes one shard ready to be searched; gets its distinct vectors in order of their smallest id.
Index = Callable[[np.ndarray], Search]


def usable(vector: str | Column) -> Column:
    """True for a vector with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Best:
    """The largest keys seen for each query, and whose they are."""

    def __init__(self, queries: int, wanted: int):
        self.keys = np.full((queries, wanted), -np.inf)
        self.found = np.full((queries, wanted), -1)

    def floor(self) -> np.ndarray:
        """What a key must reach to be among the best of its query."""
        return self.keys.min(axis=1)

    def offer(self, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray) -> None:
        """A row of keys for each of the queries, a column for each of the vectors."""
        wanted = self.keys.shape[1]
        better = keys.max(axis=1) > self.keys[queries].min(axis=1)
        queries, keys = queries[better], keys[better]
        keys = np.hstack([self.keys[queries], keys])
        found = np.hstack([self.found[queries], np.broadcast_to(vectors, (len(queries), len(vectors)))])
        top = np.argpartition(-keys, wanted - 1, axis=1)[:, :wanted]
        self.keys[queries] = np.take_along_axis(keys, top, axis=1)
        self.found[queries] = np.take_along_axis(found, top, axis=1)

    def hits(self) -> tuple[np.ndarray, np.ndarray]:
        query, place = np.nonzero(self.keys > -np.inf)
        return query, self.found[query, place]


class Shard:
    """Vectors of one length, indexed once and then searched for one batch of queries after another."""

    def __init__(self, rows: pa.Table, index: Index):
        ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector")) + 0.0
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, group = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        by_first = np.argsort(first)
        place = np.empty_like(by_first)
        place[by_first] = np.arange(len(first))
        self.distinct = vectors[first[by_first]]
        self.copies = pd.DataFrame({"at": place[group.ravel()], "vec_id": ids})
        self.search = index(self.distinct)

    def nearest(self, queries: pa.Table, wanted: int) -> pa.RecordBatch:
        asked_ids, asked = queries.column("vec_id").to_numpy(), matrix(queries.column("vector"))
        query, at = self.search(asked, wanted + 1)
        score = (asked[query] * self.distinct[at]).sum(axis=1)
        copies = self.copies[self.copies.groupby("at").cumcount() <= wanted]
        found = pd.DataFrame({"query_id": asked_ids[query], "at": at, "score": score}).merge(copies, on="at")
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found = found.groupby("query_id").head(wanted)
        return pa.RecordBatch.from_arrays([pa.array(found["query_id"], pa.int64()), pa.array(found["vec_id"], pa.int64()),
                                           pa.array(found["score"], pa.float64())], ["query_id", "vec_id", "score"])


def search_in_blocks(vectors: DataFrame, queries: DataFrame, wanted: int, index: Index) -> DataFrame:
    """For each query the ``wanted`` other vectors with the largest inner product.

    Both tables hold vec_id and vector (array of doubles).  Returns query_id, rank from 1, vec_id
    and score, ties to the smaller vec_id.  Every shard of vectors meets every block of queries, and
    only vectors of one length are compared.  A shard is of bounded size and comes first; its queries
    follow in batches, so it is indexed once for a whole block.  Within a shard equal vectors are
    searched once, so thousands of copies cost no more than one.  Rows with the vec_id of a query are
    not among its results.
    """
    vectors, queries = materialised(vectors), materialised(queries)
    shards, blocks = 1 + vectors.count() // SHARD, 1 + queries.count() // QUERY_BLOCK

    def spread(rows: DataFrame, asked: int, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.lit(asked).alias("asked"), F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    def meet(batches):
        unit, waiting, shard = None, [], None
        for batch in in_slices(batches, QUERIES_AT_ONCE):
            marks = np.column_stack([batch.column(name).to_numpy() for name in [*UNIT, "asked"]])
            edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1), len(marks)]
            for start, end in zip(edges, edges[1:], strict=False):
                rows, (*here, asked) = batch.slice(start, end - start), marks[start]
                if here != unit:
                    unit, waiting, shard = here, [], None
                if not asked:
                    waiting.append(rows)
                elif waiting or shard:
                    if waiting:
                        shard, waiting = Shard(pa.Table.from_batches(waiting), index), []
                    yield shard.nearest(pa.Table.from_batches([rows]), wanted)

    near = (spread(vectors, 0, "shard", shards, "block", blocks)
            .unionByName(spread(queries, 1, "block", blocks, "shard", shards))
            .repartition(*UNIT).sortWithinPartitions(*UNIT, "asked")
            .mapInArrow(meet, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
