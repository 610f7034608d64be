"""Approximate and sampled summaries: distinct counts, quantiles, heavy hitters, samples.

These run in one pass with bounded per-group state: HyperLogLog++ for
distinct counts, a Greenwald-Khanna style sketch for quantiles (both Spark
built-ins merged map-side), exact partial sums for heavy hitters, and a
seeded hash for reproducible Bernoulli sampling that does not depend on how
the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], column: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, group: list[str], column: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group; rank error at most n / ``accuracy``."""
    q = F.percentile_approx(column, quantiles, accuracy)
    agg = df.filter(F.col(column).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float, name: str) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``share`` of the total.

    Per-key sums are exact and combined map-side, so a dominant key costs
    one partial row per task; the total is a one-row scalar subquery.
    """
    rows = df.filter(F.col(key).isNotNull())
    total = rows.agg(F.coalesce(F.sum(weight), F.lit(0))).scalar()
    per_key = rows.groupBy(key).agg(F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias(name))
    return per_key.filter(F.col(name) >= F.lit(share) * total)


def hash_sample(key: Column, fraction: float, seed: int) -> Column:
    """True for a reproducible ``fraction`` of rows, decided by a seeded hash of ``key``."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30))
    return bucket < F.lit(int(fraction * (1 << 30)))
