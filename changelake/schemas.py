"""Declared schemas of the lake's tables and of its raw inputs.

Every read passes one of these, so partition columns stay text (``hour`` is
``'05'``, not 5) and a hex ``batch_id`` never turns into a number.
"""

from pyspark.sql import types as T

# The 14 enriched event columns, in table order.
ENRICHED = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("namespace", T.LongType()),
    T.StructField("length_old", T.LongType()),
    T.StructField("length_new", T.LongType()),
    T.StructField("bytes_changed", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

PARTITION_COLUMNS = ["dt", "hour"]

# The landed events table: enriched columns, the batch fingerprint, then the
# processing-time partition columns.
EVENTS = T.StructType(ENRICHED.fields + [
    T.StructField("batch_id", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("hour", T.StringType()),
])
EVENTS_COLUMNS = [f.name for f in EVENTS.fields]

# The six additive measures of a per-minute, per-wiki partial aggregate.
MEASURES = [
    "event_count", "edit_count", "new_page_count", "bot_count",
    "total_bytes_changed", "abs_bytes_changed",
]

PARTIALS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("wiki", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
    + [
        T.StructField("batch_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)
PARTIALS_COLUMNS = [f.name for f in PARTIALS.fields]

ROLLUP_COLUMNS = ["window_start", "wiki"] + MEASURES

# Records read from the stream, one row each.
FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INVOCATIONS = T.StructType([
    T.StructField("invocation_id", T.LongType()),
    T.StructField("consumer", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("iterator_age_ms", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("memory_used_mb", T.LongType()),
])

ENVELOPE_RECORD = T.StructType([
    T.StructField("eventID", T.StringType()),
    T.StructField("eventSource", T.StringType()),
    T.StructField("kinesis", T.StructType([
        T.StructField("partitionKey", T.StringType()),
        T.StructField("sequenceNumber", T.StringType()),
        T.StructField("approximateArrivalTimestamp", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ])),
])

ENVELOPES = T.StructType([
    T.StructField("envelope_id", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(ENVELOPE_RECORD)),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DELIVERY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("delivery_stream", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BATCH_SUMMARY = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("received", T.LongType()),
    T.StructField("enriched", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("duplicates", T.LongType()),
    T.StructField("windows", T.LongType()),
])

# Schemas of the named input tables, by table name.
TABLES = {
    "change_feed": FEED,
    "consumer_invocations": INVOCATIONS,
    "feed_envelopes": ENVELOPES,
    "sse_captures": CAPTURES,
    "delivery_lines": DELIVERY_LINES,
    "landed_events": EVENTS,
    "landed_partials": PARTIALS,
}
