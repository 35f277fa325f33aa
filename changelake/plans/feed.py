"""Jobs over the raw change feed: enrichment, validation, per-batch
de-duplication, window partials, batch counters and feed profiles.

Every batch_no is its own batch for validation, first-wins de-duplication,
fingerprint, clock and partitions, and all batches are handled by one plan;
nothing loops over batches on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.columns import (
    id_digest,
    json_kind,
    partition_day,
    partition_hour,
    tumbling_window,
    variant_field,
    with_parsed_json,
)
from changelake.operators.dedupe import first_per_key, mark_first
from changelake.operators.enrich import enrich_frame, reject_reason
from changelake.operators.partials import measure_columns, rollup, with_window
from changelake.schemas import ENRICHED_COLUMNS, EVENTS_COLUMNS, MEASURES, PARTIALS_COLUMNS
from changelake.sources.tables import read_table

FEED_META = ["seq", "shard_id", "partition_key", "arrived_at", "batch_no", "polled_at"]

# End of the feed's two days: the clock of the feed's busiest-wikis report.
FEED_AS_OF = datetime(2026, 3, 4, tzinfo=timezone.utc)


@dataclass
class FeedBatches:
    """The ingest path over a feed DataFrame, as lazily built DataFrames.

    ``feed`` has the change_feed columns.  Each stage is a plain DataFrame,
    so a query uses only what it needs and Catalyst prunes the rest.
    """

    feed: DataFrame
    window_seconds: int = 60

    @cached_property
    def parsed(self) -> DataFrame:
        """Every feed row with ``doc`` (null when the payload is not JSON)."""
        return with_parsed_json(self.feed, "payload", "doc", FEED_META + ["payload"])

    @cached_property
    def received(self) -> DataFrame:
        """Rows whose payload is JSON, enriched and judged: feed metadata, the
        14 enriched columns and ``reject_reason``."""
        rows = enrich_frame(self.parsed.where(F.col("doc").isNotNull()), FEED_META + ["payload"], "doc", "polled_at")
        return rows.withColumn("reject_reason", reject_reason(F.col("event_id"), F.col("event_time"), F.col("wiki")))

    @cached_property
    def valid(self) -> DataFrame:
        return self.received.where(F.col("reject_reason").isNull()).drop("reject_reason", "payload")

    @cached_property
    def judged(self) -> DataFrame:
        """Every feed row, enriched, with ``received`` (its payload is JSON),
        ``valid``, and ``first``: it has the lowest seq of the valid rows with
        its event_id in its batch.

        Rows are dealt by batch once, which serves every later step per batch.
        A batch holds no more than the consumer reads at once, so none is hot."""
        parsed = self.parsed.withColumn("received", F.col("doc").isNotNull())
        rows = enrich_frame(parsed, FEED_META + ["received"], "doc", "polled_at")
        valid = F.col("received") & reject_reason(F.col("event_id"), F.col("event_time"), F.col("wiki")).isNull()
        return mark_first(rows.withColumn("valid", valid).repartition("batch_no"), ["batch_no", "valid", "event_id"], ["seq"])

    @cached_property
    def kept(self) -> DataFrame:
        """Valid rows, first per event_id within each batch (lowest seq)."""
        return self.judged.where("valid and first").drop("received", "valid", "first")

    @cached_property
    def ranked_partials(self) -> DataFrame:
        """Partials of every batch, each with its batch's fingerprint, clock,
        partitions and ``_last``, the highest batch_no sharing its
        (batch_id, dt, hour)."""
        return ranked_batch_partials(self.kept, self.window_seconds)

    @cached_property
    def partials_by_batch(self) -> DataFrame:
        """Partials of every batch before the overwrite rule, with batch_no."""
        return self.ranked_partials.select("batch_no", *PARTIALS_COLUMNS)

    @cached_property
    def fingerprints(self) -> DataFrame:
        """One row per batch with kept rows: batch_no, batch_id, processed_at, dt, hour."""
        return self.ranked_partials.groupBy("batch_no").agg(
            F.first("batch_id").alias("batch_id"), F.first("processed_at").alias("processed_at"),
            F.first("dt").alias("dt"), F.first("hour").alias("hour"),
        )

    @cached_property
    def partials(self) -> DataFrame:
        """The partials table: surviving batches' rows with batch_no."""
        return self.ranked_partials.where(F.col("batch_no") == F.col("_last")).select("batch_no", *PARTIALS_COLUMNS)

    @cached_property
    def survivors(self) -> DataFrame:
        """Batches whose output remains after same-key batches overwrite."""
        return self.partials.groupBy("batch_no").agg(
            F.first("batch_id").alias("batch_id"), F.first("dt").alias("dt"), F.first("hour").alias("hour")
        )

    @cached_property
    def events_by_batch(self) -> DataFrame:
        """Kept rows of every batch before the overwrite rule, with batch_no."""
        joined = self.kept.join(self.fingerprints.drop("processed_at"), "batch_no")
        return joined.select(*EVENTS_COLUMNS, "batch_no")

    @cached_property
    def events_with_batch(self) -> DataFrame:
        """Surviving batches' kept rows: the events columns plus batch_no."""
        joined = self.kept.join(self.survivors.select("batch_no", "batch_id", "dt", "hour"), "batch_no")
        return joined.select(*EVENTS_COLUMNS, "batch_no")

    @cached_property
    def events(self) -> DataFrame:
        """The landed events table: surviving batches' kept rows."""
        return self.events_with_batch.select(*EVENTS_COLUMNS)

    @cached_property
    def summary(self) -> DataFrame:
        """Per batch counters; the law received = enriched + dropped + duplicates holds."""
        valid, kept = F.col("valid"), F.col("valid") & F.col("first")
        window = F.struct(tumbling_window(F.col("event_time"), self.window_seconds).alias("window_start"), "wiki")
        return self.judged.groupBy("batch_no").agg(
            id_digest(F.array_sort(F.collect_list(F.when(kept, F.col("event_id"))))).alias("batch_id"),
            F.min("polled_at").alias("processed_at"),
            F.count_if("received").alias("received"),
            F.count_if(kept).alias("enriched"),
            F.count_if(F.col("received") & ~valid).alias("dropped"),
            F.count_if(valid & ~F.col("first")).alias("duplicates"),
            F.size(F.collect_set(F.when(kept, window))).cast("bigint").alias("windows"),
        )


def ranked_batch_partials(kept: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per batch, window and wiki: the six measures, the batch's fingerprint
    (SHA-1 over its sorted kept ids), processed_at, dt, hour and ``_last``.

    A batch's partials and ids are gathered in one row, so the fingerprint is
    computed once. A batch is bounded by the source's record limit per read.
    """
    parts = with_window(kept, window_seconds).groupBy("batch_no", "window_start", "wiki").agg(
        *measure_columns(), F.collect_list("event_id").alias("_ids"), F.min("polled_at").alias("_polled"),
    )
    per_batch = parts.groupBy("batch_no").agg(
        id_digest(F.array_sort(F.flatten(F.collect_list("_ids")))).alias("batch_id"),
        F.min("_polled").alias("processed_at"),
        F.collect_list(F.struct("window_start", "wiki", *MEASURES)).alias("_parts"),
    )
    same_key = Window.partitionBy("batch_id", "dt", "hour")
    dated = per_batch.withColumn("dt", partition_day(F.col("processed_at"))).withColumn("hour", partition_hour(F.col("processed_at")))
    last = dated.withColumn("_last", F.max("batch_no").over(same_key))
    return last.select("batch_no", "batch_id", "processed_at", "dt", "hour", "_last", F.inline("_parts"))


def feed_batches(spark: SparkSession, tables_dir: str) -> FeedBatches:
    return FeedBatches(read_table(spark, tables_dir, "change_feed"))


# ---------------------------------------------------------------------------
# Jobs


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received feed row flattened into the 14 enriched columns, with
    its seq and batch_no; nothing rejected."""
    return feed_batches(spark, tables_dir).received.select("seq", "batch_no", *ENRICHED_COLUMNS)


def rejected_rows(batches: FeedBatches) -> DataFrame:
    return batches.received.where(F.col("reject_reason").isNotNull()).select(
        "seq", "batch_no", "reject_reason", "payload"
    )


def window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partials table computed from the feed: per batch, 60-second
    event-time windows per wiki, after the overwrite rule."""
    return feed_batches(spark, tables_dir).partials.select(*PARTIALS_COLUMNS)


def place_in_batch(partials: DataFrame) -> DataFrame:
    """Add position: each partial's place in its batch by window, then wiki."""
    batch = Window.partitionBy("dt", "hour", "batch_id").orderBy("window_start", "wiki")
    return partials.withColumn("position", (F.row_number().over(batch) - 1).cast("bigint"))


def run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch counters added up over the whole feed (one row)."""
    summary = feed_batches(spark, tables_dir).summary
    return summary.agg(
        F.count(F.lit(1)).alias("batches"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["received", "enriched", "dropped", "duplicates", "windows"]],
    )


def ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received events per minute over the arrival span (one row)."""
    parsed = feed_batches(spark, tables_dir).parsed.where(F.col("doc").isNotNull())
    stats = parsed.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    elapsed = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(1_000_000.0)
    return stats.select(
        "records", "first_arrival", "last_arrival",
        (F.col("records") / F.greatest(elapsed, F.lit(0.000001)) * 60).cast("double").alias("events_per_minute"),
    )


def feed_edits_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-minute metrics per wiki from the raw feed."""
    return rollup(feed_batches(spark, tables_dir).partials)


def feed_busiest_wikis(spark: SparkSession, tables_dir: str, as_of: datetime = FEED_AS_OF, minutes: int = 15, top: int = 10) -> DataFrame:
    """Top wikis by events in the feed's last ``minutes``, end to end from
    raw payloads."""
    from changelake.plans.dashboards import busiest

    return busiest(rollup(feed_batches(spark, tables_dir).partials), as_of, minutes, top)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late kept events arrive, per wiki and arrival hour."""
    kept = feed_batches(spark, tables_dir).kept
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        kept.select("wiki", F.date_trunc("hour", "arrived_at").alias("hour_start"), delay.alias("delay"))
        .groupBy("wiki", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > 60).alias("late_1m"),
            F.count_if(F.col("delay") > 3600).alias("late_1h"),
            F.count_if(F.col("delay") > 86400).alias("late_1d"),
            F.floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
        )
    )


def late_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose events arrived over several batches: late data added to
    its true event-time window."""
    partials = feed_batches(spark, tables_dir).partials
    return (
        partials.groupBy("window_start", "wiki")
        .agg(
            F.count_distinct("batch_no").alias("batches"),
            F.sum("event_count").cast("bigint").alias("event_count"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
        )
        .where(F.col("batches") > 1)
    )


def cross_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events kept in more than one batch (before the overwrite rule)."""
    kept = feed_batches(spark, tables_dir).kept
    return (
        kept.groupBy("event_id")
        .agg(
            F.count_distinct("batch_no").alias("batches"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("batches") > 1)
    )


def double_count_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and wiki, the per-batch rollup's count against counting each
    event once (at the window and wiki of its first kept copy)."""
    batches = feed_batches(spark, tables_dir)
    counted = rollup(batches.partials).select("window_start", "wiki", F.col("event_count").alias("counted"))
    first = first_per_key(batches.kept, ["event_id"], ["seq"])
    distinct = (
        first.select(tumbling_window(F.col("event_time"), batches.window_seconds).alias("window_start"), "wiki")
        .groupBy("window_start", "wiki")
        .agg(F.count(F.lit(1)).alias("distinct"))
    )
    zero = F.lit(0).cast("bigint")
    both = counted.join(distinct, ["window_start", "wiki"], "full_outer").select(
        "window_start", "wiki",
        F.coalesce("counted", zero).alias("counted"),
        F.coalesce("distinct", zero).alias("distinct"),
    )
    return both.where(F.col("counted") != F.col("distinct")).withColumn("excess", F.col("counted") - F.col("distinct"))


def routing_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received records whose routing key differs from the wiki they are
    aggregated under (or whose wiki is missing), per key and wiki."""
    received = feed_batches(spark, tables_dir).received
    return (
        received.where(F.col("wiki").isNull() | (F.col("wiki") != F.col("partition_key")))
        .groupBy("partition_key", "wiki")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Raw fields whose JSON kinds are profiled, as (name, JSON path).
PROFILED_FIELDS = [
    ("meta.id", "$.meta.id"),
    ("id", "$.id"),
    ("timestamp", "$.timestamp"),
    ("wiki", "$.wiki"),
    ("type", "$.type"),
    ("namespace", "$.namespace"),
    ("bot", "$.bot"),
    ("minor", "$.minor"),
    ("length.old", "$.length.old"),
    ("length.new", "$.length.new"),
    ("title", "$.title"),
    ("user", "$.user"),
]


def payload_field_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw field and JSON kind over payloads that are JSON objects.

    Field lookups, their kinds and the profile are separate projections, so
    each lookup runs once per row; the raw field text is read only for
    whole decimals, where a VARIANT does not keep whether ``.0`` was written.
    """
    parsed = feed_batches(spark, tables_dir).parsed
    objects = parsed.where(
        F.col("doc").isNotNull()
        & (F.substring(F.ltrim(F.col("payload"), F.lit(" \t\r\n")), 1, 1) == "{")
    )
    names = [f"_f{i}" for i in range(len(PROFILED_FIELDS))]
    fields = objects.select(
        "payload", *[variant_field(F.col("doc"), path).alias(n) for n, (_, path) in zip(names, PROFILED_FIELDS)]
    )
    kinds = fields.select(*[
        json_kind(F.col(n), F.get_json_object(F.col("payload"), path)).alias(n)
        for n, (_, path) in zip(names, PROFILED_FIELDS)
    ])
    profile = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(n).alias("kind")) for n, (field, _) in zip(names, PROFILED_FIELDS)
    ])
    return kinds.select(F.inline(profile)).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("rows"))


def partition_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per shard and routing key, with each key's share of its shard."""
    feed = read_table(spark, tables_dir, "change_feed")
    counts = feed.groupBy("shard_id", "partition_key").agg(F.count(F.lit(1)).alias("rows"))
    shard_total = F.sum("rows").over(Window.partitionBy("shard_id"))
    return counts.withColumn("share", (F.col("rows") / shard_total).cast("double"))


def reject_reasons_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows per arrival hour and reason ('not json' for
    payloads that are not JSON)."""
    batches = feed_batches(spark, tables_dir)
    not_json = batches.parsed.where(F.col("doc").isNull()).select("arrived_at", F.lit("not json").alias("reason"))
    invalid = batches.received.where(F.col("reject_reason").isNotNull()).select(
        "arrived_at", F.col("reject_reason").alias("reason")
    )
    return (
        not_json.unionByName(invalid)
        .groupBy(F.date_trunc("hour", "arrived_at").alias("hour_start"), "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ingest_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records wait before their batch is processed, per processing
    hour: delay = polled_at minus the batch's earliest arrival."""
    feed = read_table(spark, tables_dir, "change_feed")
    per_batch = feed.groupBy("batch_no").agg(
        F.min("polled_at").alias("polled_at"), F.min("arrived_at").alias("first_arrival")
    )
    delay = (F.unix_micros("polled_at") - F.unix_micros("first_arrival")) / F.lit(1_000_000.0)
    return (
        per_batch.select(F.date_trunc("hour", "polled_at").alias("hour_start"), delay.alias("delay"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.max("delay").cast("double").alias("max_delay_seconds"),
            F.avg("delay").cast("double").alias("mean_delay_seconds"),
            F.count_if(F.col("delay") > 60).alias("slow_batches"),
        )
    )




# Plain SQL (DuckDB dialect) over the named tables, stating what the reports
# above return; tests compare the Spark jobs with them.

PARTITION_KEY_SKEW_SQL = """
SELECT shard_id, partition_key, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY shard_id) AS share
FROM change_feed GROUP BY shard_id, partition_key
"""

INGEST_FRESHNESS_SQL = """
WITH b AS (SELECT batch_no, min(polled_at) AS polled_at,
                  (epoch_us(min(polled_at)) - epoch_us(min(arrived_at))) / 1e6 AS delay
           FROM change_feed GROUP BY batch_no)
SELECT to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start, count(*) AS batches,
       max(delay) AS max_delay_seconds, avg(delay) AS mean_delay_seconds,
       CAST(count(*) FILTER (WHERE delay > 60) AS BIGINT) AS slow_batches
FROM b GROUP BY 1
"""
