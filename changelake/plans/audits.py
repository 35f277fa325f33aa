"""Audits of the landed lake: partition inventory, replays, reconciliation of
partials against events, and the declared-schema scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import EVENTS_COLUMNS, PARTIALS_COLUMNS
from changelake.sources.tables import read_table


def events_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events with the declared schema: dt, hour and batch_id stay text."""
    return read_table(spark, tables_dir, "landed_events").select(*EVENTS_COLUMNS)


def partials_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed partials with the declared schema, columns in table order."""
    return read_table(spark, tables_dir, "landed_partials").select(*PARTIALS_COLUMNS)


def inventory(events: DataFrame, partials: DataFrame) -> DataFrame:
    """Rows, batches and the time range per partition of both tables."""
    def per_partition(df: DataFrame, name: str, ts: str) -> DataFrame:
        return df.groupBy("dt", "hour").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.min(ts).alias("min_time"),
            F.max(ts).alias("max_time"),
        ).select(F.lit(name).alias("table_name"), "dt", "hour", "rows", "batches", "min_time", "max_time")

    return per_partition(events, "events", "event_time").unionByName(per_partition(partials, "partials", "window_start"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory(read_table(spark, tables_dir, "landed_events"), read_table(spark, tables_dir, "landed_partials"))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches written to the partials table more than once (several
    processing times or several partitions)."""
    partials = read_table(spark, tables_dir, "landed_partials")
    per_batch = partials.groupBy("batch_id").agg(
        F.count_distinct("processed_at").alias("writes"),
        F.count_distinct("dt", "hour").alias("partitions"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_batch.where((F.col("writes") > 1) | (F.col("partitions") > 1))


def reconcile(events: DataFrame, partials: DataFrame) -> DataFrame:
    """Batches whose partial event counts and landed event rows disagree.

    Partials are kept longer than events, so a batch only in partials is
    considered only when all its partial rows are in partitions no older
    than the oldest landed event partition.
    """
    oldest_events_dt = events.agg(F.min("dt")).scalar()
    from_partials = partials.groupBy("batch_id").agg(
        F.sum("event_count").cast("bigint").alias("partial_events"), F.min("dt").alias("_first_dt")
    )
    from_events = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("event_rows"))
    both = from_partials.join(from_events, "batch_id", "full_outer")
    considered = both.where(F.col("event_rows").isNotNull() | (F.col("_first_dt") >= oldest_events_dt))
    zero = F.lit(0).cast("bigint")
    counted = considered.select(
        "batch_id",
        F.coalesce("partial_events", zero).alias("partial_events"),
        F.coalesce("event_rows", zero).alias("event_rows"),
    )
    status = (
        F.when(F.col("event_rows") == 0, F.lit("events_missing"))
        .when(F.col("partial_events") == 0, F.lit("partials_missing"))
        .otherwise(F.lit("count_mismatch"))
    )
    return counted.where(F.col("partial_events") != F.col("event_rows")).withColumn("status", status)


def partials_events_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(read_table(spark, tables_dir, "landed_events"), read_table(spark, tables_dir, "landed_partials"))


# Plain SQL (DuckDB dialect) over the named tables, stating what the reports
# above return; tests compare the Spark jobs with them.

PARTITION_INVENTORY_SQL = """
SELECT 'events' AS table_name, dt, hour, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       min(event_time) AS min_time, max(event_time) AS max_time
FROM landed_events GROUP BY dt, hour
UNION ALL
SELECT 'partials', dt, hour, count(*), count(DISTINCT batch_id), min(window_start), max(window_start)
FROM landed_partials GROUP BY dt, hour
"""

REPLAYED_BATCHES_SQL = """
SELECT batch_id, count(DISTINCT processed_at) AS writes, count(DISTINCT (dt, hour)) AS partitions,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at, count(*) AS rows
FROM landed_partials GROUP BY batch_id
HAVING count(DISTINCT processed_at) > 1 OR count(DISTINCT (dt, hour)) > 1
"""

PARTIALS_EVENTS_RECONCILE_SQL = """
WITH p AS (SELECT batch_id, CAST(sum(event_count) AS BIGINT) AS partial_events, min(dt) AS first_dt
           FROM landed_partials GROUP BY batch_id),
     e AS (SELECT batch_id, count(*) AS event_rows FROM landed_events GROUP BY batch_id),
     j AS (SELECT coalesce(p.batch_id, e.batch_id) AS batch_id, coalesce(partial_events, 0) AS partial_events,
                  coalesce(event_rows, 0) AS event_rows, e.batch_id IS NOT NULL AS in_events, first_dt
           FROM p FULL OUTER JOIN e ON p.batch_id = e.batch_id)
SELECT batch_id, partial_events, event_rows,
       CASE WHEN event_rows = 0 THEN 'events_missing' WHEN partial_events = 0 THEN 'partials_missing'
            ELSE 'count_mismatch' END AS status
FROM j
WHERE (in_events OR first_dt >= (SELECT min(dt) FROM landed_events)) AND partial_events <> event_rows
"""
