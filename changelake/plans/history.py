"""Histories of changes: one wiki's in a period, and everybody's from all sources."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.columns import strict_json
from changelake.operators.enrich import enrich_frame
from changelake.plans.captures import captures
from changelake.plans.envelopes import envelope_batches, feed_envelopes
from changelake.plans.feed import feed_batches
from changelake.schemas import ENRICHED, ENRICHED_COLUMNS, EVENTS
from changelake.session import configure, fresh_dir
from changelake.sinks.ndjson import land_lines
from changelake.sources.sse import capture_events
from changelake.sources.tables import read_table

FILE_INDEX = "file_name string, rows long, first_wiki string, last_wiki string, first_time timestamp, last_time timestamp"


def write_by_wiki(events: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write the events by wiki and time of change, with an index of what each file
    holds. A large wiki fills many files, each with a stretch of time."""
    files = events.count() // rows_per_file + 1
    events.repartitionByRange(files, "wiki", "event_time").sortWithinPartitions("wiki", "event_time").write.parquet(path + "/files")
    stored = events.sparkSession.read.schema(events.schema).parquet(path + "/files")
    index = stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("rows"), F.min("wiki").alias("first_wiki"), F.max("wiki").alias("last_wiki"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
    )
    index.write.parquet(path + "/index")


@dataclass
class Lookup:
    """What a lookup found, and how many files it could leave unread."""

    rows: DataFrame
    files_read: int
    files_skipped: int


def look_up(spark: SparkSession, path: str, schema: T.StructType, wiki: str, start: datetime, end: datetime) -> Lookup:
    """The wiki's changes from ``start`` up to, but not including, ``end``, from the
    files that can hold some."""
    wanted = (F.col("first_wiki") <= wiki) & (F.col("last_wiki") >= wiki) & (F.col("last_time") >= start) & (F.col("first_time") < end)
    index = spark.read.schema(FILE_INDEX).parquet(path + "/index")
    names = [f"{path}/files/{row.file_name}" for row in index.where(wanted).collect()]
    rows = spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)
    return Lookup(rows.where((F.col("wiki") == wiki) & (F.col("event_time") >= start) & (F.col("event_time") < end)), len(names), index.count() - len(names))


def wiki_history(
    spark: SparkSession, tables_dir: str, wiki: str = "enwiki", start: datetime = datetime(2026, 2, 20, tzinfo=timezone.utc),
    end: datetime = datetime(2026, 2, 22, tzinfo=timezone.utc), rows_per_file: int = 2_000_000,
) -> DataFrame:
    """What happened on one wiki in a period, by the time of the changes themselves:
    events that landed days later belong to it. How many files that took is written
    beside the events, in ``lookups``."""
    configure(spark)
    path = fresh_dir(spark, "events-by-wiki")
    write_by_wiki(read_table(spark, tables_dir, "landed_events"), path, rows_per_file)
    found = look_up(spark, path, EVENTS, wiki, start, end)
    spark.createDataFrame([(wiki, found.files_read, found.files_skipped)], "wiki string, files_read long, files_skipped long").write.parquet(path + "/lookups")
    return found.rows


def unite_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per event_id over all sources: the copy ingested first (nulls last),
    ties by source and then by the columns in order, with its source and the number
    of sources that have the event. Rows without an id, wiki or time are left out."""
    rows = None
    for name, events in sources.items():
        own = events.where("event_id != '' and wiki != '' and event_time is not null").select(*ENRICHED_COLUMNS, F.lit(name).alias("source"))
        rows = own if rows is None else rows.union(own)
    copy = F.struct(F.col("ingested_at").isNull().alias("undated"), F.col("ingested_at").alias("first"), "source", *ENRICHED_COLUMNS)
    united = rows.groupBy("event_id").agg(F.min(copy).alias("copy"), F.size(F.collect_set("source")).cast("long").alias("sources"))
    return united.select(*(F.col(f"copy.{c}").alias(c) for c in (*ENRICHED_COLUMNS, "source")), "sources")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unite the old lake and every raw source into one history table, each event
    once, and return it."""
    configure(spark)
    path = fresh_dir(spark, "change-history")
    captured = capture_events(captures(spark, tables_dir)).select("started_at", strict_json(F.col("payload")).alias("doc"))
    feed, envelopes = feed_batches(spark, tables_dir), envelope_batches(feed_envelopes(spark, tables_dir))
    # A batch's rows are needed for its fingerprint and then for its events; they are decoded once.
    kept = [batches.kept.persist(StorageLevel.MEMORY_AND_DISK) for batches in (feed, envelopes)]
    try:
        unite_sources({
            "landed_events": read_table(spark, tables_dir, "landed_events"),
            "change_feed": feed.events,
            "feed_envelopes": envelopes.events,
            "delivery_lines": land_lines(read_table(spark, tables_dir, "delivery_lines"))[0],
            "sse_captures": enrich_frame(captured, [], "doc", "started_at"),
        }).write.parquet(path)
    finally:
        for rows in kept:
            rows.unpersist()
    return spark.read.schema(T.StructType([*ENRICHED.fields, T.StructField("source", T.StringType()), T.StructField("sources", T.LongType())])).parquet(path)
