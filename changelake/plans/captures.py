"""Jobs over captured server-sent-event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.columns import present_string, strict_json, variant_field
from changelake.session import fresh_dir
from changelake.sinks.records import publish, read_records
from changelake.sources import sse
from changelake.sources.tables import read_table


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sse_captures")


def sse_capture_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsed event of each capture."""
    return sse.capture_events(captures(spark, tables_dir)).select("capture_id", "event_no", "payload")


def take_first_events(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` parsed events of each capture (none for n = 0)."""
    return sse_capture_scan(spark, tables_dir).where(F.col("event_no") < F.lit(n))


def capture_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture: frames with data, parsed events, skipped frames, comment
    lines, CRLF line ends and an unterminated last frame."""
    return sse.capture_health(captures(spark, tables_dir))


def keyed_records(events: DataFrame) -> DataFrame:
    """Captured JSON-object events as keyed records with a global ordinal.

    key = wiki, else server_name, else 'unknown'; value = compact JSON of
    the payload.  The ordinal orders records by capture start, capture and
    event number.  It is a per-capture offset (a running sum over one row
    per capture) plus the event's rank in its capture, so no task ever holds
    all records.
    """
    doc = strict_json(F.col("payload"))
    objects = events.withColumn("_doc", doc).where(
        F.substring(F.ltrim(F.col("payload"), F.lit(" \t\r\n")), 1, 1) == "{"
    )
    keyed = objects.select(
        "capture_id", "started_at", "event_no",
        F.coalesce(
            present_string(variant_field(F.col("_doc"), "$.wiki")),
            present_string(variant_field(F.col("_doc"), "$.server_name")),
            F.lit("unknown"),
        ).alias("key"),
        F.to_json(F.col("_doc")).alias("value"),
    )
    rank = F.row_number().over(Window.partitionBy("capture_id").orderBy("event_no")) - 1
    ranked = keyed.withColumn("_rank", rank)
    per_capture = ranked.groupBy("capture_id", "started_at").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_capture.select(
        "capture_id",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("started_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return ranked.join(offsets, "capture_id").select(
        "capture_id", "event_no", (F.col("_offset") + F.col("_rank")).cast("bigint").alias("ordinal"), "key", "value"
    )


def capture_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish captured events as keyed records and return what was delivered.
    The log keeps their number with the delivery's name."""
    records = keyed_records(sse.capture_events(captures(spark, tables_dir)))
    log = fresh_dir(spark, "capture-publish")
    publish(records, log, "captures")
    return read_records(spark, log).select("capture_id", "event_no", "ordinal", "key", "value")
