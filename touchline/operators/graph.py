"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round is a join of the edge table with the current vertex state plus an aggregate by
vertex, so its work is proportional to the edges and spreads over the cluster.  Every round's
state goes to the shared checkpoint folder, so lineage stays short and a lost executor costs
one round at most.  What each vertex adds up to is written before it meets the edges again, so that
adaptive execution can split the edges of a vertex that most others hang on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest vertex around it."""
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least")).checkpoint()
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least")).checkpoint()
    moved = links.join(least, "src")
    return (moved.where(F.col("dst") > F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .union(least.select("src", F.col("least").alias("dst"))).distinct())


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its undirected component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``.  Two alternating steps turn
    each component into a star around its smallest vertex; the number of rounds grows with the
    logarithm of the component, also for long chains.
    """
    ensure_checkpoint_dir(spark)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = _hang_smaller(_hang_larger(links)).checkpoint()
    return (vertices.select("id").distinct().join(links.withColumnRenamed("src", "id"), "id", "left")
            .select("id", F.coalesce("dst", "id").alias("label")))


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed edges (``src``, ``dst``, ``w``).

    Vertices are the ids seen on edges.  Rank of dangling vertices (no
    out-weight) is spread evenly, so ranks always add up to 1.  Iterates until the L1 change is
    below ``tol``; each step shrinks it by ``damping`` at least, which bounds the steps.  Without
    edges there are no vertices and the result is empty.
    """
    ensure_checkpoint_dir(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("total_out"))
    norm = (w.join(out_w, on="src").select("src", "dst", (F.col("w") / F.col("total_out")).alias("p"))
            .checkpoint(eager=True))
    verts = (w.select(F.col("src").alias("id")).union(w.select(F.col("dst").alias("id"))).distinct()
             .join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), on="id", how="left")
             .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))).checkpoint(eager=True)
    n = verts.count()
    rank = verts.select("id", "has_out", F.lit(1.0 / max(n, 1)).alias("r"))
    for _ in range(math.ceil(math.log(tol / 2) / math.log(damping)) + 1 if n else 0):
        dangling = rank.filter(~F.col("has_out")).agg(F.coalesce(F.sum("r"), F.lit(0.0))).scalar()
        contrib = (norm.join(rank.select(F.col("id").alias("src"), "r"), on="src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        new = (rank.join(contrib, on="id", how="left")
               .select("id", "has_out", "r",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n))).alias("r2")))
        new = new.checkpoint(eager=True)
        delta = new.agg(F.sum(F.abs(F.col("r2") - F.col("r")))).first()[0]
        rank = new.select("id", "has_out", F.col("r2").alias("r"))
        if delta < tol:
            break
    return rank.select("id", "r")


def bfs_hops(spark: SparkSession, edges: DataFrame, source) -> DataFrame:
    """Fewest directed hops from ``source`` (a one-row DataFrame with column ``id``) to each reachable id."""
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    visited = frontier = source.select("id", F.lit(0).alias("hops")).checkpoint(eager=True)
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        frontier = (frontier.select(F.col("id").alias("src")).join(e, on="src").select(F.col("dst").alias("id"))
                    .distinct().join(visited.select("id"), on="id", how="left_anti")
                    .select("id", F.lit(hop).alias("hops"))).checkpoint(eager=True)
        visited = visited.union(frontier)
    return visited
