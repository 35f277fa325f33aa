"""Jobs over consumer invocation envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.batches import EMPTY_BATCH_ID
from changelake.plans.feed import FeedBatches
from changelake.schemas import BATCH_SUMMARY
from changelake.session import fresh_dir
from changelake.sinks.ingest import land, read_events
from changelake.sources import envelopes as env
from changelake.sources.tables import read_table


def feed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_envelopes")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable record of each envelope, with its decoded JSON text."""
    return env.envelope_decode(feed_envelopes(spark, tables_dir))


def envelope_retry_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records delivered in more than one envelope."""
    return env.retry_overlap(feed_envelopes(spark, tables_dir))


def envelope_batches(envelopes: DataFrame) -> FeedBatches:
    """The ingest path with one batch per envelope, clock received_at."""
    return FeedBatches(env.as_feed(env.decode_records(env.envelope_records(envelopes))))


def summarize_envelopes(envelopes: DataFrame, batches: FeedBatches) -> DataFrame:
    """One batch summary per envelope, with batch_no = envelope_id. An envelope
    without a record that decodes has counts of 0."""
    counted = batches.summary.drop("processed_at")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("received", "enriched", "dropped", "duplicates", "windows")]
    joined = envelopes.select(F.col("envelope_id").alias("batch_no"), F.col("received_at").alias("processed_at")).join(counted, "batch_no", "left")
    return joined.select("batch_no", F.coalesce("batch_id", F.lit(EMPTY_BATCH_ID)).alias("batch_id"), "processed_at", *counts)


def envelope_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of every envelope, empty ones too, from a metrics table."""
    envelopes, path = feed_envelopes(spark, tables_dir), fresh_dir(spark, "envelope-metrics")
    summarize_envelopes(envelopes, envelope_batches(envelopes)).write.parquet(path)
    return spark.read.schema(BATCH_SUMMARY).parquet(path).withColumnRenamed("batch_no", "envelope_id")


def envelope_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode envelopes, then enrich, validate, de-duplicate per envelope and
    land events, partials and per-envelope summaries; returns the landed
    events read back."""
    lake = fresh_dir(spark, "envelope-lake")
    envelopes = feed_envelopes(spark, tables_dir)
    batches = envelope_batches(envelopes)
    land(batches, lake, summarize_envelopes(envelopes, batches))
    return read_events(spark, lake)
