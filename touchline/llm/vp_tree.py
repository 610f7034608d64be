"""Approximate nearest neighbours with a vantage-point tree in each shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import table
from touchline.llm.vectors import Best, Search, search_in_blocks, usable

LEAF = 128


@dataclass
class Node:
    """Points of a subtree, and the range of their distances to the parent's vantage point."""

    points: np.ndarray
    nearest: float = 0.0
    farthest: float = np.inf
    vantage: int = -1
    children: tuple[Node, ...] = ()


def grow(space: np.ndarray, node: Node, random: np.random.Generator) -> Node:
    """Split the points at their median distance to one of them, down to small leaves."""
    if len(node.points) > LEAF:
        node.vantage = int(random.choice(node.points))
        away = np.sqrt(((space[node.points] - space[node.vantage]) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        node.children = tuple(grow(space, Node(node.points[half], away[half[0]], away[half[-1]]), random) for half in halves)
    return node


def tree_index(vectors: np.ndarray, factor: float) -> Search:
    """A tree that finds the vectors with the largest inner products as nearest neighbours.

    One more coordinate gives all vectors the same length and is zero for queries; then the largest
    inner product is the smallest distance, and the triangle inequality holds.  A subtree is skipped
    if the distance it must have at least, times ``factor``, is over the worst distance still
    wanted: factor 1 is exact, a larger one skips more.
    """
    squares = (vectors ** 2).sum(axis=1)
    reach = squares.max()
    space = np.column_stack([vectors, np.sqrt(np.maximum(reach - squares, 0))])
    root = grow(space, Node(np.arange(len(vectors))), np.random.default_rng(len(vectors)))

    def search(queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        lengths = (queries ** 2).sum(axis=1) + reach
        best = Best(len(queries), wanted)

        def distance(asked: np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(lengths[asked] - 2 * products, 0))

        def visit(node: Node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if not node.children:
                best.offer(asked, queries[asked] @ vectors[node.points].T, node.points)
                return
            away = distance(asked, queries[asked] @ vectors[node.vantage])
            inner, outer = node.children
            inside = away < (inner.farthest + outer.nearest) / 2
            # Every query goes to its own side first, which tells it how near the other must be.
            for first, second, own in ((inner, outer, inside), (outer, inner, ~inside)):
                mine, mine_away = asked[own], away[own]
                visit(first, mine)
                least = np.maximum(np.maximum(mine_away - second.farthest, second.nearest - mine_away), 0)
                visit(second, mine[least * factor <= distance(mine, best.floor()[mine]) + 1e-9])

        visit(root, np.arange(len(queries)))
        return best.hits()

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, wanted: int = 20, factor: float = 1.2) -> DataFrame:
    """Each query's nearest other vectors by inner product: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding.  A vector that is null, empty, all zero or holds a null
    or non-finite component takes no part.  Every usable vector is in a tree.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return (rows.where(usable("embedding") & F.exists("embedding", lambda x: x != 0))
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")))

    return search_in_blocks(cleaned(vectors), cleaned(queries), wanted, lambda v: tree_index(v, factor))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    rows = table(spark, root, "embeddings")
    return nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0))
