"""Session settings that the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs for its results to be right:
# times are UTC; payloads with a repeated key keep the last value (as JSON
# decoders usually do); timestamps are written as plain microseconds; a
# partitioned overwrite replaces only the partitions it writes.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a (possibly shared) session."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Within the block, shuffles have at most ``most`` partitions. Streams keep
    the number that they first started with."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "changelake") -> SparkSession:
    """A session for local runs and tests; clusters pass their own session."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RESULT_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder the session names in ``spark.checkpoint.dir``.  A local
    session without that setting gets a fresh folder of its own, so a laptop
    or test run works unchanged; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="changelake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder, for one run of one job."""
    root = shared_dir(spark)
    return _join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root and not root.startswith("file:"):
        return root.rstrip("/") + "/" + name
    path = root[len("file:"):] if root.startswith("file:") else root
    return os.path.join(path, name)
