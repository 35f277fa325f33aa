"""Lake jobs: backfill and replay of the feed, quarantine and metrics tables,
NDJSON export and landing, retention, compaction and the materialized rollup.

Every job writes under a fresh folder of the session's shared folder and
returns what it wrote, read back with the declared schema.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.dedupe import first_per_key
from changelake.operators.partials import measure_columns, with_window
from changelake.plans.feed import feed_batches, place_in_batch, rejected_rows
from changelake.schemas import BATCH_SUMMARY, EVENTS, EVENTS_COLUMNS, MEASURES, PARTIALS, PARTIALS_COLUMNS, ROLLUP_COLUMNS
from changelake.session import configure, fresh_dir
from changelake.sinks.ingest import land, read_events
from changelake.sinks.lake import compact, drop_partitions, read_lake_table, replace_by_key, stored_rows, vacuum, write_partitioned
from changelake.sinks.ndjson import export_lines, land_lines
from changelake.sinks.rollup import fold_days, merge_partitions, read_rollup
from changelake.sources.tables import read_table
from changelake.streaming.jobs import stream_ingest_into

RETENTION_AS_OF = datetime(2026, 3, 20, tzinfo=timezone.utc)


def backfill_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the landed events and partials from the whole feed in one
    batch run (every batch_no still its own batch); returns the events."""
    lake = fresh_dir(spark, "backfill-lake")
    land(feed_batches(spark, tables_dir), lake)
    return read_events(spark, lake)


def idempotent_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a lake, then process every batch again with the
    same rows and clock; returns the events afterwards (unchanged)."""
    lake = fresh_dir(spark, "replay-lake")
    stream_ingest_into(spark, tables_dir, lake)
    land(feed_batches(spark, tables_dir), lake)
    return read_events(spark, lake)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that fail validation, with the first failing reason, written
    to a quarantine table partitioned by reason."""
    configure(spark)
    path = fresh_dir(spark, "quarantine")
    rejected_rows(feed_batches(spark, tables_dir)).write.mode("overwrite").partitionBy("reject_reason").parquet(path)
    back = spark.read.schema("seq bigint, batch_no bigint, payload string, reject_reason string").parquet(path)
    return back.select("seq", "batch_no", "reject_reason", "payload")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch counters written to a metrics table, read back."""
    configure(spark)
    path = fresh_dir(spark, "batch-metrics")
    summary = feed_batches(spark, tables_dir).summary
    summary.write.mode("overwrite").parquet(path)
    return spark.read.schema(BATCH_SUMMARY).parquet(path)


def ordered_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each batch's partials in the order of window and wiki, so that
    files can be read in time order; returns them with their position."""
    configure(spark)
    path = fresh_dir(spark, "ordered-partials")
    placed = place_in_batch(feed_batches(spark, tables_dir).partials.select(*PARTIALS_COLUMNS))
    write_partitioned(placed, path, ["dt", "hour"], order=["batch_id", "position"])
    stored = T.StructType([*PARTIALS.fields, T.StructField("position", T.LongType())])
    return spark.read.schema(stored).parquet(path).select(*PARTIALS_COLUMNS, "position")


def repair_partials(partials: DataFrame, events: DataFrame) -> DataFrame:
    """One write of each batch's partials, and partials rebuilt from the events
    of batches that have none; ``rebuilt`` tells them apart.

    Of several writes the latest stays, ties by the largest dt, hour and
    measures. Of several copies of an event in a batch the one ingested last
    counts. Repairing the result again changes nothing."""
    latest = F.max(F.struct("processed_at", "dt", "hour", *MEASURES)).alias("latest")
    once = partials.groupBy("batch_id", "window_start", "wiki").agg(latest).select("batch_id", "window_start", "wiki", "latest.*")
    lost = events.join(partials.select("batch_id").distinct(), "batch_id", "left_anti")
    newest_first = lost.withColumn("_age", -F.unix_micros("ingested_at"))
    copies = first_per_key(newest_first, ["batch_id", "event_id"], ["_age", "event_time", "wiki", "event_type", "is_bot", "bytes_changed"])
    clocks = lost.groupBy("batch_id").agg(F.max("ingested_at").alias("processed_at"))
    rebuilt = with_window(copies).groupBy("batch_id", "window_start", "wiki").agg(*measure_columns()).join(clocks, "batch_id")
    rebuilt = rebuilt.withColumn("dt", F.date_format("processed_at", "yyyy-MM-dd")).withColumn("hour", F.date_format("processed_at", "HH"))
    return once.select(*PARTIALS_COLUMNS, F.lit(False).alias("rebuilt")).union(rebuilt.select(*PARTIALS_COLUMNS, F.lit(True)))


def partials_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired partials table and return it."""
    configure(spark)
    path = fresh_dir(spark, "repaired-partials")
    repaired = repair_partials(read_table(spark, tables_dir, "landed_partials"), read_table(spark, tables_dir, "landed_events"))
    write_partitioned(repaired, path, ["dt", "hour"], order=["window_start", "wiki"])
    stored = T.StructType([*PARTIALS.fields, T.StructField("rebuilt", T.BooleanType())])
    return spark.read.schema(stored).parquet(path).select(*PARTIALS_COLUMNS, "rebuilt")


def ndjson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events as one compact JSON object per line, written as text
    partitioned by dt and hour; returns dt, hour and line."""
    configure(spark)
    path = fresh_dir(spark, "ndjson-export")
    lines = export_lines(read_table(spark, tables_dir, "landed_events"))
    lines.write.mode("overwrite").partitionBy("dt", "hour").text(path)
    return spark.read.schema("value string, dt string, hour string").text(path).select(
        "dt", "hour", F.col("value").alias("line")
    )


def ndjson_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered JSON lines converted into the events schema; bad lines go to
    an error folder partitioned by error type and dt.  Returns the good rows."""
    configure(spark)
    root = fresh_dir(spark, "ndjson-landing")
    good, bad = land_lines(read_table(spark, tables_dir, "delivery_lines"))
    write_partitioned(good, root + "/events", ["dt", "hour"])
    bad.write.mode("overwrite").partitionBy("error_type", "dt").parquet(root + "/events_errors")
    schema = T.StructType(EVENTS.fields + [T.StructField("line_id", T.LongType())])
    back = spark.read.schema(schema).parquet(root + "/events")
    return back.select("line_id", *[c for c in EVENTS_COLUMNS if c != "batch_id"])


def expired_partitions(events: DataFrame, as_of: datetime, retention_days: int) -> DataFrame:
    """Event partitions whose dt is before the date of as_of minus the
    retention, with their row counts."""
    cutoff = (as_of.astimezone(timezone.utc) - timedelta(days=retention_days)).strftime("%Y-%m-%d")
    return events.where(F.col("dt") < F.lit(cutoff)).groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("rows"))


def expire_events(spark: SparkSession, table: str, as_of: datetime, retention_days: int) -> DataFrame:
    """Delete the expired (dt, hour) partitions from the lake's events table;
    returns them with their row counts.  Partials are never touched.  Files that
    a reader has pinned go with a later vacuum."""
    path = fresh_dir(spark, "expired-report")
    expired_partitions(read_lake_table(spark, table, EVENTS), as_of, retention_days).write.parquet(path)
    result = spark.read.schema("dt string, hour string, rows bigint").parquet(path)
    drop_partitions(spark, table, {f"dt={row.dt}/hour={row.hour}" for row in result.toLocalIterator()})
    vacuum(spark, table)
    return result


def events_retention(spark: SparkSession, tables_dir: str, as_of: datetime = RETENTION_AS_OF, retention_days: int = 30) -> DataFrame:
    """Land the events into a lake, expire partitions older than the
    retention and return what expired."""
    configure(spark)
    table = fresh_dir(spark, "retention-lake") + "/events"
    replace_by_key(read_table(spark, tables_dir, "landed_events"), table, EVENTS, ["dt", "hour", "batch_id"])
    return expire_events(spark, table, as_of, retention_days)


def land_in_parts(events: DataFrame, table: str, writes: int) -> None:
    """Land the events in several writes, which leaves many small files."""
    for part in range(writes):
        own = events.where(F.pmod(F.xxhash64("batch_id"), F.lit(writes)) == part)
        replace_by_key(own, table, EVENTS, ["dt", "hour", "batch_id"])


def maintain(spark: SparkSession, table: str, as_of: datetime, retention_days: int) -> None:
    """Expire old event partitions, compact the rest, and delete the files that
    nothing uses any more."""
    expire_events(spark, table, as_of, retention_days)
    compact(spark, table, EVENTS)
    vacuum(spark, table)


def lake_maintenance(spark: SparkSession, tables_dir: str, as_of: datetime = RETENTION_AS_OF, retention_days: int = 30) -> DataFrame:
    """Land events and partials, do the nightly upkeep, and count the rows in all
    files that are still stored, whether or not a table lists them."""
    configure(spark)
    lake = fresh_dir(spark, "maintained-lake")
    land_in_parts(read_table(spark, tables_dir, "landed_events"), lake + "/events", writes=2)
    replace_by_key(read_table(spark, tables_dir, "landed_partials"), lake + "/partials", PARTIALS, ["dt", "hour", "batch_id"])
    maintain(spark, lake + "/events", as_of, retention_days)
    stored = [stored_rows(spark, f"{lake}/{name}", schema).select(F.lit(name).alias("table_name"), "dt", "hour") for name, schema in (("events", EVENTS), ("partials", PARTIALS))]
    return stored[0].union(stored[1]).groupBy("table_name", "dt", "hour").agg(F.count("*").alias("rows"))


def events_compaction(spark: SparkSession, tables_dir: str, writes: int = 3) -> DataFrame:
    """Land the events in several writes, which leaves many small files, compact
    every (dt, hour) partition, and return the whole table afterwards."""
    configure(spark)
    table = fresh_dir(spark, "compaction-lake") + "/events"
    land_in_parts(read_table(spark, tables_dir, "landed_events"), table, writes)
    compact(spark, table, EVENTS)
    return read_lake_table(spark, table, EVENTS).select(*EVENTS_COLUMNS)


def rollup_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a materialized per-minute rollup by merging landed partials
    partition by partition: first the older days, which are then folded, then
    the newest day, then all of them again (which changes nothing).  Returns
    the rollup."""
    configure(spark)
    root = fresh_dir(spark, "rollup")
    partials = read_table(spark, tables_dir, "landed_partials")
    newest = partials.agg(F.max("dt")).first()[0] or ""
    merge_partitions(spark, root, partials.where(F.col("dt") < newest))
    fold_days(spark, root, before=newest)
    merge_partitions(spark, root, partials.where(F.col("dt") >= newest))
    merge_partitions(spark, root, partials)
    return read_rollup(spark, root).select(*ROLLUP_COLUMNS)
