"""Sinks: Parquet tables, CSV exports and JDBC exports.

File-system calls go through Hadoop's FileSystem API on the driver, so the
same code works on HDFS, object stores and local disks.  They touch metadata
only (exists, rename, listing); row data is always written by executors.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_marker(spark: SparkSession, path: str, content: str) -> bool:
    """Atomically create a small marker file holding ``content``.

    The content is written to a file of its own first and then renamed, so a marker is never seen
    without it.  Returns False when the marker already exists (another attempt published first); an
    existing marker is never replaced.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    # Drafts lie beside the folder of markers, where no listing takes them for one.
    draft = hadoop.Path(target.getParent().getParent(), f".drafts/{draft.getName()}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    fs.mkdirs(target.getParent())
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), no_options)
    except Py4JJavaError as failed:
        fs.delete(draft, False)
        if "FileAlreadyExists" in failed.java_exception.getClass().getName():
            return False
        raise
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files, each with a header row and no index column."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table's rows while keeping its definition.

    ``truncate`` makes Spark empty the existing table instead of dropping and
    recreating it; a table that does not exist yet is created.  Rows are
    inserted by the executors in parallel batches.
    """
    props = {"truncate": "true", "batchsize": "10000", **(properties or {})}
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
