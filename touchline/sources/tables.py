"""Stored-table scans.

Tables are Parquet, one folder or file per table under a root path.  Scans are
lazy, so filters and projections in later plans reach the Parquet reader
(``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import BY_FEED, BY_NAME, ENTITIES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table (or feed) by name below ``root``."""
    df = spark.read.parquet(table_path(root, name))
    spec = BY_NAME.get(name)
    if spec is not None:
        return df.select(*[df[c].cast(spec.schema[c].dataType).alias(c) for c in spec.columns])
    spec = BY_FEED.get(name)
    if spec is not None:
        schema = spec.feed_schema
        return df.select(*[df[c].cast(schema[c].dataType).alias(c) for c in schema.fieldNames()])
    return df


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five stored tables, keyed by table name."""
    return {e.name: read_table(spark, root, e.name) for e in ENTITIES}


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Expose tables to ``spark.sql`` under their names (optionally prefixed)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
