"""Invocation envelopes: unnest records and decode their base64 data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import strict_json

# Standard base64 with padding and nothing else (no line breaks or blanks).
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def envelope_records(envelopes: DataFrame) -> DataFrame:
    """One row per records element with a kinesis part: envelope_id,
    position (0-based), sequence_number, partition_key, arrival and data."""
    exploded = envelopes.select(
        "envelope_id", "shard_id", "received_at", F.posexplode("records").alias("position", "record")
    )
    return exploded.where(F.col("record.kinesis").isNotNull()).select(
        "envelope_id", "shard_id", "received_at",
        F.col("position").cast("bigint").alias("position"),
        F.col("record.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("record.kinesis.partitionKey").alias("partition_key"),
        F.col("record.kinesis.approximateArrivalTimestamp").alias("arrival_epoch"),
        F.col("record.kinesis.data").alias("data"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Records whose data is strict base64 of UTF-8 JSON text, with
    ``payload`` = the decoded text.  Anything else is skipped."""
    data = F.col("data")
    well_formed = data.isNotNull() & (F.length(data) > 0) & data.rlike(STRICT_BASE64)
    # Out of a generator, so that the filters don't decode the data again.
    text = F.when(well_formed, F.unbase64(data)).cast("string").alias("payload")
    decoded = records.select("*", F.inline(F.array(F.struct(text))))
    return decoded.where(F.is_valid_utf8(F.col("payload"))).where(strict_json(F.col("payload")).isNotNull())


def envelope_decode(envelopes: DataFrame) -> DataFrame:
    return decode_records(envelope_records(envelopes)).select("envelope_id", "position", "sequence_number", "payload")


def retry_overlap(envelopes: DataFrame) -> DataFrame:
    """Stream records (by sequence number) delivered in more than one envelope."""
    records = envelope_records(envelopes).where(F.col("sequence_number").isNotNull())
    return (
        records.groupBy("sequence_number")
        .agg(
            F.count_distinct("envelope_id").alias("envelopes"),
            F.min("envelope_id").alias("first_envelope_id"),
            F.max("envelope_id").alias("last_envelope_id"),
        )
        .where(F.col("envelopes") > 1)
    )


def as_feed(decoded: DataFrame) -> DataFrame:
    """Decoded records in the change_feed shape: each envelope is one batch
    with clock received_at, and records keep list order."""
    return decoded.select(
        F.col("position").alias("seq"),
        "shard_id",
        "partition_key",
        F.coalesce(F.timestamp_micros((F.col("arrival_epoch") * 1_000_000).cast("bigint")), F.col("received_at")).alias("arrived_at"),
        F.col("envelope_id").alias("batch_no"),
        F.col("received_at").alias("polled_at"),
        "payload",
    )
