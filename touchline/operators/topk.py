"""Top-1 with ties and top-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the largest non-null value.

    The maximum is a one-row scalar subquery, so the filter stays a narrow
    operator over ``df``; no row limit is applied, ties are all kept and an
    all-null (or empty) input gives no row.
    """
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())
