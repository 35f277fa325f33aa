"""Stream the raw change feed into the lake.

The feed is read with the file stream source, whose triggers know nothing of
consumer batches: one batch may come in several files and triggers. Each trigger
lands its raw rows first. Then every batch that it touched is computed again
from all its rows so far and replaces its own output. So the lake does not
depend on file boundaries, trigger timing, stops or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.plans.feed import FeedBatches
from changelake.schemas import EVENTS, FEED
from changelake.session import configure
from changelake.sinks.ingest import land
from changelake.sinks.lake import replace_by_key

KEPT = T.StructType(
    [f for f in EVENTS.fields if f.name in ("event_id", "event_time", "event_type", "wiki")]
    + [T.StructField("batch_no", T.LongType()), T.StructField("polled_hour", T.StringType())]
)


def feed_stream(spark: SparkSession, feed_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a streaming DataFrame (declared schema)."""
    configure(spark)
    reader = spark.readStream.schema(FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_path)


def ingest_micro_batch(lake: str, window_seconds: int = 60):
    """The foreachBatch function: land the batches that a trigger touched."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        whole = whole_batches(batch, epoch_id, lake.rstrip("/") + "/raw_feed")
        if whole is not None:
            land(FeedBatches(whole, window_seconds), lake)

    return run


def whole_batches(batch: DataFrame, epoch_id: int, raw: str) -> DataFrame | None:
    """Add a trigger's feed rows to the raw table, and return all rows so far of
    the consumer batches among them.

    A batch has one clock, so its rows share the raw table's partition by hour,
    and only the hours touched are read. A trigger that runs again replaces its
    own rows."""
    spark, hour = batch.sparkSession, F.date_format("polled_at", "yyyy-MM-dd-HH")
    dated = batch.select(*FEED.fieldNames(), hour.alias("polled_hour"), F.lit(epoch_id).alias("epoch"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("polled_hour", "epoch").parquet(raw)
    stored = T.StructType([*FEED.fields, T.StructField("polled_hour", T.StringType()), T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(stored).parquet(raw)
    new = rows.where(F.col("epoch") == epoch_id)
    hours = [r[0] for r in new.select("polled_hour").distinct().collect()]
    if not hours:
        return None
    touched = new.select("batch_no").distinct()
    return rows.where(F.col("polled_hour").isin(hours)).join(touched, "batch_no", "left_semi").select(*FEED.fieldNames())


def start_ingest(spark: SparkSession, feed_path: str, lake: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str = "30 seconds"):
    """Start the ingest stream; ``available_now`` processes what is there and
    stops, otherwise it runs on a processing-time trigger."""
    writer = (
        feed_stream(spark, feed_path, files_per_trigger)
        .writeStream.foreachBatch(ingest_micro_batch(lake))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def kept_rows_micro_batch(root: str):
    """foreachBatch function keeping the first row per event_id of each consumer
    batch, computed from the whole batch, in the table ``root``/kept."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        whole = whole_batches(batch, epoch_id, root + "/raw_feed")
        if whole is not None:
            kept = FeedBatches(whole).kept.withColumn("polled_hour", F.date_format("polled_at", "yyyy-MM-dd-HH"))
            replace_by_key(kept, root + "/kept", KEPT, ["polled_hour", "batch_no"], ["polled_hour"])

    return run


def run_stream(spark: SparkSession, feed_path: str, fn, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Run a foreachBatch stream over the feed until it has read everything."""
    query = (
        feed_stream(spark, feed_path, files_per_trigger)
        .writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
