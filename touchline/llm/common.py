"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir

FOLDS = 5
ADDING_TASKS = 8
# What this Python worker keeps from task to task, by key.
KEPT: dict[Hashable, Any] = {}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, with their lineage cut.

    Later steps may read them several times, and a lost executor costs no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(doc_id: str | Column) -> Column:
    """Stable fold of a document, 0 to 4, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(fold(doc_id) == 0, F.lit(False))


def utf8(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """Each text of a batch as UTF-8 bytes; a null text is empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, built once in each Python worker and kept for its next tasks."""
    if key not in KEPT:
        KEPT[key] = build()
    return KEPT[key]


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 512, keep: Hashable = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of few rows, so that very long texts do not add up in memory.

    Workers outlive their tasks, so what earlier tasks kept is dropped unless its key is ``keep``,
    and at the end what the batches took is given back.
    """
    for key in KEPT.keys() - {keep}:
        del KEPT[key]
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def added_up(parts: DataFrame, dtype: type) -> np.ndarray | int:
    """The sum of arrays of one size, each a row of ``part`` as bytes; 0 if there are none.

    A few tasks add up the arrays one by one, and one more adds theirs, so that nobody holds them all.
    """
    def add(batches):
        total = None
        for batch in in_slices(batches, 1):
            part = np.frombuffer(batch.column(0)[0].as_py(), dtype)
            total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    for tasks in (ADDING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(add, "part binary")
    return sum(np.frombuffer(row["part"], dtype) for row in parts.collect())
