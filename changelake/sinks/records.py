"""A log of keyed records, for consumers that read a stream shard by shard.

A key always goes to the same shard. A shard is a row of blocks, each in the order
of its records, so one very busy key is written by many tasks and still keeps its
order::

    _published/<name>                      names the attempt that counts, and its records
    attempt=<id>/shard=3/block=12/part-*.parquet

Each delivery has a name. Only the attempt that its file names is ever read, so a
delivery that stopped half-way shows nothing, and one that is repeated adds nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changelake.sinks import fs

RECORDS = "capture_id long, event_no long, ordinal long, key string, value string, shard int, block long"


def publish(records: DataFrame, log: str, name: str, shards: int = 8, block_records: int = 1_000_000) -> int:
    """Deliver records (capture_id, event_no, ordinal, key, value) under ``name``, a
    plain file name, and return how many that delivery holds. If it was made before,
    nothing is written and its number is returned.

    ``block_records`` is how many consecutive ordinals a block covers, which bounds
    what one file holds."""
    spark, log = records.sparkSession, log.rstrip("/")
    if (made := _published(spark, log, name)) is not None:
        return made["records"]
    attempt, counted = uuid.uuid4().hex[:12], Observation("published")
    routed = records.select(
        "capture_id", "event_no", "ordinal", "key", "value",
        F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("ordinal") / F.lit(block_records)).alias("block"),
    )
    ordered = routed.repartition("shard", "block").sortWithinPartitions("shard", "block", "ordinal")
    # Counted after the last shuffle: there, a task that runs again counts once.
    ordered.observe(counted, F.count(F.lit(1)).alias("records")).write.partitionBy("shard", "block").parquet(f"{log}/attempt={attempt}")
    delivery = {"attempt": attempt, "records": counted.get["records"]}
    try:
        fs.write_text(spark, f"{log}/_published/{name}", json.dumps(delivery))
    except FileExistsError:  # the same delivery was made meanwhile, and that one counts
        delivery = _published(spark, log, name)
    return delivery["records"]


def _published(spark: SparkSession, log: str, name: str) -> dict | None:
    path = f"{log}/_published/{name}"
    return json.loads(fs.read_text(spark, path)) if fs.exists(spark, path) else None


def deliveries(spark: SparkSession, log: str) -> dict[str, int]:
    """The finished deliveries of a log by name, with their numbers of records."""
    log = log.rstrip("/")
    return {name: _published(spark, log, name)["records"] for name in fs.list_files(spark, f"{log}/_published") if not name.startswith(".")}


def read_records(spark: SparkSession, log: str) -> DataFrame:
    """All records of the finished deliveries, with their shard and block."""
    log = log.rstrip("/")
    attempts = [_published(spark, log, name)["attempt"] for name, n in deliveries(spark, log).items() if n]
    if not attempts:
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).option("basePath", log).parquet(*[f"{log}/attempt={attempt}" for attempt in attempts])
