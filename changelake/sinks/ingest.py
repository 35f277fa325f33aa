"""Land the ingest path's output: events, partials and batch summaries.

Each is a table of its own under a lake folder (``events``, ``partials``,
``batch_summary``), partitioned by dt and hour and keyed by batch_no: landing a
batch again replaces exactly its own rows. Batches that kept no event have no
events or partials.

Batches of one hour with the same fingerprint stand for one delivery, of which
the highest batch_no counts. The tables keep them all, and reading drops the
others, so the outcome does not depend on the order of writes.

The three tables change together: a reader of one snapshot finds all of a batch
or nothing, also after a stop between two writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.schemas import BATCH_SUMMARY, EVENTS, EVENTS_COLUMNS, PARTIALS, PARTIALS_COLUMNS
from changelake.sinks.lake import TableWrite, read_together, replace_together

BATCH_KEY = ["dt", "hour", "batch_no"]
# Stored layouts: the declared columns plus the batch_no that wrote them.
EVENTS_STORED = T.StructType(EVENTS.fields + [T.StructField("batch_no", T.LongType())])
PARTIALS_STORED = T.StructType(PARTIALS.fields + [T.StructField("batch_no", T.LongType())])
SUMMARY_WITH_PARTITIONS = T.StructType(
    BATCH_SUMMARY.fields + [T.StructField("dt", T.StringType()), T.StructField("hour", T.StringType())]
)


STORED = {"events": EVENTS_STORED, "partials": PARTIALS_STORED, "batch_summary": SUMMARY_WITH_PARTITIONS}


def land(batches, lake: str, summary: DataFrame | None = None) -> None:
    """Write a FeedBatches' events, partials and summaries under ``lake``;
    ``summary`` replaces the batches' own summaries.

    All three come from the same judged rows, which are persisted for the
    writes instead of being decoded for each.
    """
    judged = batches.judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dated = (summary or batches.summary).withColumn("dt", F.date_format("processed_at", "yyyy-MM-dd")).withColumn(
            "hour", F.date_format("processed_at", "HH")
        )
        replace_together(judged.sparkSession, lake, {
            "events": TableWrite(batches.events_by_batch, EVENTS_STORED, BATCH_KEY),
            "partials": TableWrite(batches.partials_by_batch, PARTIALS_STORED, BATCH_KEY, ["batch_no", "window_start", "wiki"]),
            "batch_summary": TableWrite(dated, SUMMARY_WITH_PARTITIONS, BATCH_KEY),
        })
    finally:
        judged.unpersist()


@dataclass
class Snapshot:
    """The lake's tables as of one write. ``events`` and ``partials`` have batch_no
    and are without the batches that a later one replaced; ``summary`` has all."""

    events: DataFrame
    partials: DataFrame
    summary: DataFrame


def read_snapshot(spark: SparkSession, lake: str) -> Snapshot:
    """Of batches with equal fingerprint and hour only the last counts, whatever
    the order of writes."""
    tables = read_together(spark, lake, STORED)
    same = ["dt", "hour", "batch_id"]
    batches = tables["batch_summary"].where("enriched > 0").select(*same, "batch_no")
    replaced = batches.join(batches.groupBy(same).agg(F.max("batch_no").alias("_last")), same).where("batch_no < _last").select(*BATCH_KEY)
    events, partials = (tables[name].join(replaced, BATCH_KEY, "left_anti") for name in ("events", "partials"))
    return Snapshot(events, partials, tables["batch_summary"])


def read_events(spark: SparkSession, lake: str) -> DataFrame:
    return read_snapshot(spark, lake).events.select(*EVENTS_COLUMNS)


def read_partials(spark: SparkSession, lake: str) -> DataFrame:
    return read_snapshot(spark, lake).partials.select(*PARTIALS_COLUMNS)


def read_summary(spark: SparkSession, lake: str) -> DataFrame:
    return read_snapshot(spark, lake).summary.select(*BATCH_SUMMARY.fieldNames())
