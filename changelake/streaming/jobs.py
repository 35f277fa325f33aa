"""Streaming jobs over the change feed, each writing to a fresh folder under
the session's shared folder and returning what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.partials import measure_changes, rollup, with_window
from changelake.plans.feed import FeedBatches
from changelake.schemas import ENRICHED, FEED, PARTIALS, ROLLUP_COLUMNS
from changelake.session import configure, fresh_dir, shuffle_partitions
from changelake.sinks.ingest import read_events, read_snapshot
from changelake.sinks.lake import read_lake_table
from changelake.sources.tables import stream_table, table_path
from changelake.streaming.ingest import (
    KEPT,
    feed_stream,
    kept_rows_micro_batch,
    run_stream,
    start_ingest,
)
from changelake.streaming.once import ChangeLog, follow

# What the metrics need of a feed row.
COUNTED = T.StructType([FEED["seq"], *(ENRICHED[name] for name in ("event_id", "event_time", "event_type", "wiki", "is_bot", "bytes_changed"))])
ROLLUP = [PARTIALS[name] for name in ROLLUP_COLUMNS]


def feed_source(tables_dir: str) -> str:
    """Stream source path of the feed table. It is a pattern that matches this
    name only, since a stream takes a single file by pattern but not by name."""
    path = table_path(tables_dir, "change_feed")
    return f"{path[:-1]}[{path[-1]}]"


def stream_ingest_into(spark: SparkSession, tables_dir: str, lake: str, files_per_trigger: int | None = None) -> None:
    """Stream the feed into ``lake`` until everything is read; the stream's
    checkpoint lives in the lake, so running again continues from it."""
    configure(spark)
    query = start_ingest(spark, feed_source(tables_dir), lake, lake + "/_checkpoints/ingest", files_per_trigger)
    query.awaitTermination()


def stream_ingest(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a fresh lake and return the landed events."""
    lake = fresh_dir(spark, "stream-lake")
    stream_ingest_into(spark, tables_dir, lake, files_per_trigger)
    return read_events(spark, lake)


def batch_outcomes(spark: SparkSession, lake: str) -> DataFrame:
    """What a reader of ``lake`` finds of each batch: its rows in events and
    partials, and whether it landed, was replaced by a later delivery, or had
    nothing to land."""
    snapshot = read_snapshot(spark, lake)
    found = snapshot.summary.select("batch_no", "batch_id", "processed_at", "enriched")
    for name, rows in (("event_rows", snapshot.events), ("partial_rows", snapshot.partials)):
        found = found.join(rows.groupBy("batch_no").agg(F.count("*").alias(name)), "batch_no", "left")
    status = F.when(F.col("enriched") == 0, "empty").when(F.col("event_rows").isNull(), "replaced").otherwise("landed")
    none = F.lit(0).cast("long")
    return found.select("batch_no", "batch_id", "processed_at", status.alias("status"), F.coalesce("event_rows", none).alias("event_rows"), F.coalesce("partial_rows", none).alias("partial_rows"))


def atomic_ingest(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a lake whose events, partials and summaries change
    together; returns what a reader finds of each batch."""
    lake = fresh_dir(spark, "atomic-lake")
    stream_ingest_into(spark, tables_dir, lake, files_per_trigger)
    return batch_outcomes(spark, lake)


def distinct_edits_per_minute(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute metrics per wiki counting each event once across the whole
    stream: the lowest-seq valid row of each event_id counts, however late
    its copies arrive.

    Each trigger adds what it changes to the windows: new events, and a
    correction where an earlier copy of a counted event arrives.  The metrics
    are sums over these.  With the ``root`` of an earlier run, the stream goes
    on where that ended.
    """
    root = root or fresh_dir(spark, "distinct-per-minute")
    log = ChangeLog(spark, root + "/changes", COUNTED)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        deltas = with_window(log.add(batch, epoch_id)).groupBy("window_start", "wiki").agg(*measure_changes()).withColumn("epoch", F.lit(epoch_id))
        deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(root + "/windows")

    valid = FeedBatches(stream_table(spark, tables_dir, "change_feed", files_per_trigger)).valid
    follow(valid.select(*COUNTED.fieldNames()), ["seq"], root + "/_checkpoints/once", publish)
    deltas = spark.read.schema(T.StructType([*ROLLUP, T.StructField("epoch", T.LongType())])).parquet(root + "/windows")
    return rollup(deltas).where("event_count > 0")


def sliding_activity(spark: SparkSession, tables_dir: str, length_minutes: int = 5, slide_minutes: int = 1, root: str | None = None) -> DataFrame:
    """Five-minute event-time windows per wiki sliding every minute, over
    kept rows of the whole stream, late rows included.

    Each micro-batch lands its kept rows; the windows are counted over them
    with Spark's sliding ``window``, which assigns each row to every window
    holding it. With the ``root`` of an earlier run, the stream goes on where
    that ended."""
    configure(spark)
    root = root or fresh_dir(spark, "sliding-activity")
    run_stream(spark, feed_source(tables_dir), kept_rows_micro_batch(root), root + "/_checkpoints/kept")
    kept = read_lake_table(spark, root + "/kept", KEPT)
    windows = F.window("event_time", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    return kept.groupBy(windows.alias("w"), "wiki").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "edit").alias("edits")
    ).select(F.col("w.start").alias("window_start"), "wiki", "events", "edits")


def watermarked_window_counts(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes",
                              window_length: str = "1 minute", ahead: str = "5 minutes", root: str | None = None,
                              files_per_trigger: int = 1) -> DataFrame:
    """Per-minute counts per wiki from a true streaming aggregation with an
    event-time watermark: windows are emitted once the watermark passes
    them, and events later than ``lateness`` behind the latest event time
    seen are dropped.  Windows that the watermark has not passed when the
    feed ends stay open and come with a later run.

    A wrong clock must not close windows for everybody: events dated more
    than ``ahead`` after their own arrival never reach the watermark.  They
    go to the table ``root``/future instead.  With the ``root`` of an earlier
    run, the stream goes on where that ended."""
    configure(spark)
    root = root or fresh_dir(spark, "watermarked-counts")
    tasks = spark.sparkContext.defaultParallelism
    future = F.col("event_time") > F.col("arrived_at") + F.expr(f"INTERVAL {ahead}")

    def valid(files: int | None, spread: int = 0) -> DataFrame:
        feed = feed_stream(spark, feed_source(tables_dir), files)
        return FeedBatches(feed.repartition(spread) if spread else feed).valid

    # A trigger's few files are spread over all cores before they are parsed.
    counts = (
        valid(files_per_trigger, tasks).where(~future).withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window_length).alias("w"), "wiki")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "edit").alias("edits"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "wiki", "events", "edits")
    )
    # No watermark here, so these rows don't depend on how many files a trigger takes.
    wrong_clocks = valid(None).where(future).select("seq", "event_id", "event_time", "arrived_at", "wiki")
    # The open windows are few, and every trigger writes a state file for each partition.
    with shuffle_partitions(spark, tasks):
        for name, rows in (("counts", counts), ("future", wrong_clocks)):
            query = (
                rows.writeStream.outputMode("append").format("parquet")
                .option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/_checkpoints/{name}")
                .trigger(availableNow=True).start()
            )
            query.awaitTermination()
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, wiki string, events bigint, edits bigint"
    ).parquet(root + "/counts")
