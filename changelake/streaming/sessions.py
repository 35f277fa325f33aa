"""Editing sessions kept up to date by a stream.

A trigger computes the days anew in which its changes lie, for their users only. A
day's piece of a session ends at midnight; reading joins the pieces. So a late event
extends, joins or reopens sessions like any other, and nothing is ever final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.plans.events import sessionize
from changelake.schemas import EVENTS
from changelake.session import configure, fresh_dir
from changelake.sinks.lake import read_lake_table, replace_by_key
from changelake.sources.tables import stream_table
from changelake.streaming.once import ChangeLog, follow

# An event's first copy is the one ingested first, ties by the rest in turn.
COPY_ORDER = ["ingested_at", "event_time", "user", "wiki"]
COPY = T.StructType([EVENTS[name] for name in ["event_id", *COPY_ORDER]])
PIECES = T.StructType().add("user", "string").add("piece_start", "timestamp").add("piece_end", "timestamp").add("events", "long").add("wikis", T.ArrayType(T.StringType())).add("day", "string")


def update_pieces(changes: DataFrame, log: ChangeLog, path: str, gap_seconds: int) -> None:
    """Replace the pieces of all users and days with changes."""
    touched = changes.select("user", "day").distinct()
    days = [row.day for row in changes.select("day").distinct().collect()]
    if not days:
        return
    held = log.read().where(F.col("day").isin(days)).join(touched, ["user", "day"], "left_semi")
    held = held.groupBy("user", "day", "event_time", "wiki").agg(F.sum("change").alias("n")).where("n > 0")
    pieces = sessionize(held, "user", "event_time", gap_seconds, tie="wiki").groupBy("user", "day", "_session").agg(
        F.min("event_time").alias("piece_start"), F.max("event_time").alias("piece_end"), F.sum("n").alias("events"), F.collect_set("wiki").alias("wikis")
    )
    # Users who lost all events of a day keep one empty piece.
    replace_by_key(touched.join(pieces, ["user", "day"], "left"), path, PIECES, ["user", "day"], ["day"])


def read_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """All sessions as of the last trigger. One is open while its end is at most
    the gap before the latest ingestion."""
    user = Window.partitionBy("user").orderBy("piece_start")
    pause = F.unix_micros("piece_start") - F.unix_micros(F.lag("piece_end").over(user))
    pieces = read_lake_table(spark, root + "/pieces", PIECES).where("events > 0").withColumn("starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    sessions = pieces.withColumn("session", F.sum("starts").over(user)).groupBy("user", "session").agg(
        F.min("piece_start").alias("session_start"), F.max("piece_end").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("wikis")))).cast("long").alias("wikis"),
    )
    clock = spark.read.schema("latest timestamp, epoch long").parquet(root + "/clock").agg(F.max("latest")).scalar()
    is_open = F.unix_micros(clock) - F.unix_micros("session_end") <= gap_seconds * 1_000_000
    return sessions.select("user", "session_start", "session_end", "events", "wikis", is_open.alias("is_open"))


def follow_sessions(spark: SparkSession, tables_dir: str, root: str, gap_seconds: int = 1800, files_per_trigger: int | None = None) -> None:
    """Stream the landed events into the sessions at ``root`` until all are read;
    running again goes on from there."""
    configure(spark)
    log = ChangeLog(spark, root + "/changes", COPY)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        clock = batch.agg(F.max("latest").alias("latest")).withColumn("epoch", F.lit(epoch_id))
        clock.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(root + "/clock")
        update_pieces(log.add(batch, epoch_id), log, root + "/pieces", gap_seconds)

    events = stream_table(spark, tables_dir, "landed_events", files_per_trigger)
    # Events without a user belong to no session, but they move the clock.
    rows = events.select(F.when(F.col("user").isNotNull(), F.col("event_id")).alias("event_id"), *COPY_ORDER)
    follow(rows, COPY_ORDER, root + "/_checkpoints/sessions", publish)


def editor_sessions_streaming(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Editing sessions per user from a stream of landed events; 30 minutes without
    events end a session. With the ``root`` of an earlier run, the stream goes on
    where that ended."""
    root = root or fresh_dir(spark, "sessions")
    follow_sessions(spark, tables_dir, root, files_per_trigger=files_per_trigger)
    return read_sessions(spark, root)
