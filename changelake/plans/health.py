"""Consumer health reports over the invocation metrics.

Metric rows may be sent twice; rows with the same invocation_id are one
attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.columns import tumbling_window
from changelake.plans.feed import feed_batches
from changelake.sources.tables import read_table


def invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_invocations")


def attempts(df: DataFrame) -> DataFrame:
    """One row per invocation_id (repeated metric rows are identical)."""
    return df.dropDuplicates(["invocation_id"])


def consumer_lag_alarm(spark: SparkSession, tables_dir: str, threshold_ms: int = 60000, periods: int = 3,
                       period_seconds: int = 60) -> DataFrame:
    """Periods in which the lag alarm fires: the maximum iterator age is over
    ``threshold_ms`` in this period and the ``periods - 1`` before it.  A
    period without rows does not breach."""
    return lag_alarm(invocations(spark, tables_dir), ["consumer"], threshold_ms, periods, period_seconds)


def consumer_lag_by_shard(spark: SparkSession, tables_dir: str, threshold_ms: int = 60000, periods: int = 3,
                          period_seconds: int = 60) -> DataFrame:
    """Periods in which the lag alarm of a single shard fires: it shows which
    shard is behind, and only a shard that lags all the time fires."""
    return lag_alarm(invocations(spark, tables_dir), ["consumer", "shard_id"], threshold_ms, periods, period_seconds)


def lag_alarm(rows: DataFrame, keys: list[str], threshold_ms: int, periods: int, period_seconds: int) -> DataFrame:
    """The lag alarm per ``keys``.  The window runs over one row per key and
    period, so it does not grow with the number of rows."""
    per_period = (
        rows
        .groupBy(*keys, tumbling_window(F.col("started_at"), period_seconds).alias("period_start"))
        .agg(F.max("iterator_age_ms").alias("max_age_ms"))
    )
    breaching = per_period.where(F.col("max_age_ms") > threshold_ms)
    span = Window.partitionBy(*keys).orderBy(F.unix_seconds("period_start")).rangeBetween(
        -(periods - 1) * period_seconds, 0
    )
    return (
        breaching.withColumn("_run", F.count(F.lit(1)).over(span))
        .where(F.col("_run") == periods)
        .select(*keys, "period_start", "max_age_ms")
    )


def consumer_error_alarm(spark: SparkSession, tables_dir: str, period_seconds: int = 300) -> DataFrame:
    """Periods with failed invocations (distinct failed invocation ids)."""
    failed = invocations(spark, tables_dir).where(F.col("status") == "error")
    return (
        failed.groupBy("consumer", tumbling_window(F.col("started_at"), period_seconds).alias("period_start"))
        .agg(F.count_distinct("invocation_id").alias("errors"))
        .where(F.col("errors") > 0)
    )


def invocation_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches attempted more than once, with the latest attempt's outcome
    (latest started_at, ties by highest invocation_id)."""
    tries = attempts(invocations(spark, tables_dir))
    latest = F.max_by(
        F.struct("consumer", "shard_id", "status"), F.struct("started_at", "invocation_id")
    )
    per_batch = tries.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        latest.alias("_last"),
    )
    return per_batch.where(F.col("attempts") > 1).select(
        "batch_no", F.col("_last.consumer").alias("consumer"), F.col("_last.shard_id").alias("shard_id"),
        "attempts", "errors", "first_started_at", "last_started_at", F.col("_last.status").alias("final_status"),
    )


def consumer_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumer health: invocations, errors, error rate, worst lag,
    records processed by successful invocations and longest duration."""
    tries = attempts(invocations(spark, tables_dir))
    daily = tries.groupBy("consumer", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("invocations"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.max("iterator_age_ms").alias("max_iterator_age_ms"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
        F.max("duration_ms").alias("max_duration_ms"),
    )
    return daily.select(
        "consumer", "day", "invocations", "errors",
        (F.col("errors") / F.col("invocations")).cast("double").alias("error_rate"),
        "max_iterator_age_ms", "records", "max_duration_ms",
    )


def rank_value(counts: DataFrame, group: str, value: str, share: float, step: float) -> DataFrame:
    """Per ``group``, the smallest ``value`` that at least ``share`` of the rows don't
    exceed, exactly; ``counts`` has one row per group and value with their number n.

    A histogram of bars ``step`` wide finds the bar that holds it, and only that
    bar's values are looked at one by one. So no task sorts a whole group."""
    bar = F.floor(F.col(value) / step)
    up_to = lambda order: Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    bars = counts.groupBy(group, bar.alias("bar")).agg(F.sum("n").alias("n")).withColumn("seen", F.sum("n").over(up_to("bar")))
    bars = bars.withColumn("rank", F.ceil(F.sum("n").over(Window.partitionBy(group)) * F.lit(str(share)).cast("decimal(10,6)")))
    held = bars.where("seen >= rank and seen - n < rank").select(group, "bar", F.expr("rank - (seen - n)").alias("rank"))
    inside = counts.withColumn("bar", bar).join(held, [group, "bar"]).withColumn("seen", F.sum("n").over(up_to(value)))
    return inside.where("seen >= rank").groupBy(group).agg(F.min(value).alias(value))


def end_to_end_latency(spark: SparkSession, tables_dir: str, share: float = 0.95) -> DataFrame:
    """Per hour of arrival, how long changes took until their batch was done, failed
    attempts included, and how many are in batches that never succeeded."""
    ends = F.unix_micros("started_at") + F.col("duration_ms") * 1000
    done = read_table(spark, tables_dir, "consumer_invocations").where("status = 'ok'").groupBy("batch_no").agg(F.min(ends).alias("done"))
    kept = feed_batches(spark, tables_dir).kept.select("batch_no", "arrived_at", "event_time").join(done, "batch_no", "left")
    latency = F.col("done") - F.unix_micros("event_time")
    counts = kept.groupBy(F.date_trunc("hour", "arrived_at").alias("hour_start"), latency.alias("latency")).agg(F.count("*").alias("n"))
    per_hour = counts.groupBy("hour_start").agg(
        F.sum("n").alias("events"), F.sum(F.when(F.col("latency").isNull(), F.col("n")).otherwise(0)).alias("unprocessed"),
        F.sum(F.when(F.col("latency") <= 60_000_000, F.col("n")).otherwise(0)).alias("within_minute"), F.max("latency").alias("longest"),
    )
    ranked = rank_value(counts.where("latency is not null"), "hour_start", "latency", share, step=1_000_000)
    return per_hour.join(ranked, "hour_start", "left").select(
        "hour_start", "events", "unprocessed", "within_minute", (F.col("latency") / 1e6).alias("p95_seconds"), (F.col("longest") / 1e6).alias("max_seconds")
    )


# Plain SQL (DuckDB dialect) over the named tables, stating what the reports
# above return; tests compare the Spark jobs with them.

CONSUMER_ERROR_ALARM_SQL = """
SELECT consumer, to_timestamp(floor(epoch(started_at) / 300) * 300) AS period_start,
       count(DISTINCT invocation_id) AS errors
FROM consumer_invocations WHERE status = 'error' GROUP BY 1, 2
"""

CONSUMER_LAG_ALARM_SQL = """
WITH p AS (
  SELECT consumer, CAST(floor(epoch(started_at) / 60) AS BIGINT) AS m, max(iterator_age_ms) AS max_age_ms
  FROM consumer_invocations GROUP BY 1, 2)
SELECT a.consumer, to_timestamp(a.m * 60) AS period_start, a.max_age_ms
FROM p a JOIN p b ON b.consumer = a.consumer AND b.m = a.m - 1
         JOIN p c ON c.consumer = a.consumer AND c.m = a.m - 2
WHERE a.max_age_ms > 60000 AND b.max_age_ms > 60000 AND c.max_age_ms > 60000
"""

CONSUMER_LAG_BY_SHARD_SQL = """
WITH p AS (
  SELECT consumer, shard_id, CAST(floor(epoch(started_at) / 60) AS BIGINT) AS m, max(iterator_age_ms) AS max_age_ms
  FROM consumer_invocations GROUP BY 1, 2, 3)
SELECT consumer, shard_id, to_timestamp(m * 60) AS period_start, max_age_ms
FROM p a WHERE max_age_ms > 60000 AND 2 = (
  SELECT count(*) FROM p b WHERE b.max_age_ms > 60000 AND b.m BETWEEN a.m - 2 AND a.m - 1
    AND b.consumer IS NOT DISTINCT FROM a.consumer AND b.shard_id IS NOT DISTINCT FROM a.shard_id)
"""

CONSUMER_HEALTH_DAILY_SQL = """
WITH t AS (SELECT DISTINCT ON (invocation_id) * FROM consumer_invocations)
SELECT consumer, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS invocations,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
       max(iterator_age_ms) AS max_iterator_age_ms,
       CAST(coalesce(sum(CASE WHEN status = 'ok' THEN record_count END), 0) AS BIGINT) AS records,
       max(duration_ms) AS max_duration_ms
FROM t GROUP BY 1, 2
"""

INVOCATION_RETRIES_SQL = """
WITH t AS (SELECT DISTINCT ON (invocation_id) * FROM consumer_invocations)
SELECT batch_no, arg_max(consumer, (started_at, invocation_id)) AS consumer,
       arg_max(shard_id, (started_at, invocation_id)) AS shard_id, count(*) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at, arg_max(status, (started_at, invocation_id)) AS final_status
FROM t GROUP BY batch_no HAVING count(*) > 1
"""
