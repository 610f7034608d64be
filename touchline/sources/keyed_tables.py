"""Tables that take in changes by rewriting only the parts that hold changed keys."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import EntitySpec
from touchline.sources import feeds, sinks

ROWS_PER_BUCKET = 1_000_000
SENT = T.StructType([T.StructField("snapshot_id", T.IntegerType()), T.StructField("line_no", T.LongType())])


@dataclass(frozen=True)
class KeyedTable:
    """One entity's rows in folders by ranges of their whole-number key, and versions that list them.

    Every row keeps where it was ``sent`` (snapshot and line; null for a row from the start), so the
    newest version of a key wins in whatever order changes come.  A version is a small marker file
    that names each range's folder.  A new one names new folders for the ranges that changed and the
    old ones for all others, and nothing is ever overwritten: a job that stops half-way leaves the
    version before.
    """

    spark: SparkSession
    folder: str
    spec: EntitySpec

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*self.spec.schema, T.StructField("sent", SENT)])

    def versions(self) -> list[int]:
        return sorted(map(int, sinks.list_dir(self.spark, f"{self.folder}/versions")))

    def version(self, number: int) -> dict:
        return json.loads(sinks.read_marker(self.spark, f"{self.folder}/versions/{number}"))

    def create(self, rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Store the first rows as version 0.  Ranges are equally wide and hold about ``rows_per_bucket`` keys."""
        low, high, count = rows.agg(F.min(self.spec.key), F.max(self.spec.key), F.count(F.lit(1))).first()
        width = max(rows_per_bucket, (high - low + 1) * rows_per_bucket // count) if count else rows_per_bucket
        version = {"low": low or 0, "width": width, "buckets": {}}
        self._write(rows.withColumn("sent", F.lit(None).cast(SENT)), version, 0)

    def upsert(self, changes: DataFrame, number: int) -> None:
        """Merge rows with ``sent`` into the latest version, as version ``number``."""
        version = self.version(self.versions()[-1])
        changes = changes.withColumn("bucket", self._bucket(version))
        touched = [str(row["bucket"]) for row in changes.select("bucket").distinct().collect()]
        stored = self._read([version["buckets"][bucket] for bucket in touched if bucket in version["buckets"]])
        both = stored.unionByName(changes.select(*self.schema.fieldNames()))
        self._write(feeds.keep_last(both, self.spec.key, order="sent", partition=()), version, number)

    def rows(self, number: int | None = None) -> DataFrame:
        """A version, or else the latest, in stored layout."""
        version = self.version(self.versions()[-1] if number is None else number)
        return self._read(list(version["buckets"].values())).select(*self.spec.columns)

    def changes(self, since: int | None, until: int) -> DataFrame:
        """What the table gained (``n`` is 1) and lost (-1) between two versions, in stored layout.

        An updated row is lost as it was and gained as it is.  Ranges that share their folder are not
        read.  Without ``since`` every row is a gain.
        """
        before = {} if since is None else self.version(since)["buckets"]
        after = self.version(until)["buckets"]

        def signed(these: dict, others: dict, sign: int) -> DataFrame:
            rows = self._read([folder for bucket, folder in these.items() if others.get(bucket) != folder])
            return rows.select(*self.spec.columns, F.lit(sign).cast("long").alias("n"))

        gained = signed(after, before, 1)
        if since is None:
            return gained
        # Rows that a range merely carried over cancel out.
        return (signed(before, after, -1).union(gained).groupBy(*self.spec.columns).agg(F.sum("n").alias("n")).where("n != 0"))

    def _bucket(self, version: dict) -> Column:
        return F.floor((F.col(self.spec.key) - version["low"]) / F.lit(version["width"]))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, version: dict, number: int) -> None:
        attempt = f"{self.folder}/parts/{uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames(), self._bucket(version).alias("bucket")).repartition("bucket")
         .write.partitionBy("bucket").parquet(attempt))
        written = [name.split("=")[1] for name in sinks.list_dir(self.spark, attempt) if name.startswith("bucket=")]
        buckets = {**version["buckets"], **{bucket: f"{attempt}/bucket={bucket}" for bucket in written}}
        sinks.write_marker(self.spark, f"{self.folder}/versions/{number}", json.dumps({**version, "buckets": buckets}))
