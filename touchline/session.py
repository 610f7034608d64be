"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings that matter for every job in the library.  Shuffle partitions are
# left to the caller (cluster default) and adaptive execution resizes them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Skip Python call-site capture on every DataFrame call; plans with many
    # expressions build several times faster.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep restartable state below this folder.  It must be
    a path every executor can reach (HDFS, S3, a shared mount).  When the
    setting is absent the session's SparkContext checkpoint folder is used; if
    neither exists an error is raised rather than guessing a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            root = ctx_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder once."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def concurrently(*tasks):
    """Run independent jobs at the same time; Spark schedules them side by side.

    Small outputs leave most executor slots idle when written one after the
    other.  Results come back in task order.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
