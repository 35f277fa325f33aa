"""Decode raw payloads and flatten them into the 14 enriched columns.

The payload is parsed once into a VARIANT; every field is then a path lookup
on its binary form.  Fields are coerced the way loose producers need: numbers
may arrive as strings or fractions, flags as strings or numbers, and fields
may be missing, null or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import (
    byte_delta,
    epoch_to_timestamp,
    json_text,
    lenient_long,
    present_string,
    present_text,
    truthy,
    variant_field,
)
from changelake.schemas import ENRICHED_COLUMNS

REASON_MISSING_ID = "missing event_id"
REASON_BAD_TIME = "missing/invalid event_time"
REASON_MISSING_WIKI = "missing wiki"

# Raw fields the enriched columns are built from, as (column, JSON path).
RAW_FIELDS = [
    ("_meta_id", "$.meta.id"),
    ("_id", "$.id"),
    ("_type", "$.type"),
    ("_wiki", "$.wiki"),
    ("_meta_domain", "$.meta.domain"),
    ("_server_name", "$.server_name"),
    ("_title", "$.title"),
    ("_user", "$.user"),
    ("_bot", "$.bot"),
    ("_minor", "$.minor"),
    ("_namespace", "$.namespace"),
    ("_length_old", "$.length.old"),
    ("_length_new", "$.length.new"),
    ("_timestamp", "$.timestamp"),
]

# Fields read as text: only JSON strings count.
STRING_FIELDS = ["_type", "_title", "_user"]
# Text fields where an empty string is absent and falls back to another field.
FALLBACK_FIELDS = ["_wiki", "_meta_domain", "_server_name"]
# Fields whose truthiness counts: their compact JSON decides it.
LOOSE_FIELDS = ["_meta_id", "_id", "_bot", "_minor"]


def _present_text(value: str) -> Column:
    return present_text(F.col(value), F.col(f"{value}_json"))


def enrich_frame(df: DataFrame, keep: list[str], doc: str = "doc", ingested_at: str = "polled_at") -> DataFrame:
    """Flatten parsed events (``doc`` is a VARIANT) into the 14 enriched
    columns, after the ``keep`` columns.

    A value counts as absent when it is missing, null, "", 0, false, [] or
    {}; "a, else b" takes b when a is absent, and text fields take only
    JSON strings.  The work is staged (field lookups, then their kinds, then
    the columns) so each lookup runs once per row and the generated code
    stays small.  The columns come out of a one-element ``inline``, so filters
    on them are not pushed below it, which would do all this work again for
    each filter.
    """
    fields = df.select(
        *keep, F.col(ingested_at).cast("timestamp").alias("_ingested_at"),
        *[variant_field(F.col(doc), path).alias(name) for name, path in RAW_FIELDS],
    )
    kinded = fields.select(
        *keep, "_ingested_at", "_timestamp", "_namespace", "_length_old", "_length_new", *LOOSE_FIELDS,
        *[json_text(F.col(n)).alias(n) for n in STRING_FIELDS],
        *[present_string(F.col(n)).alias(n) for n in FALLBACK_FIELDS],
        *[F.to_json(F.col(n)).alias(f"{n}_json") for n in LOOSE_FIELDS],
    )
    columns = F.struct(
        F.coalesce(_present_text("_meta_id"), _present_text("_id")).alias("event_id"),
        epoch_to_timestamp(lenient_long(F.col("_timestamp"))).alias("event_time"),
        F.col("_type").alias("event_type"),
        F.coalesce("_wiki", "_meta_domain").alias("wiki"),
        F.coalesce("_meta_domain", "_server_name").alias("domain"),
        F.col("_title").alias("title"),
        F.col("_user").alias("user"),
        truthy(F.col("_bot"), F.col("_bot_json")).alias("is_bot"),
        truthy(F.col("_minor"), F.col("_minor_json")).alias("is_minor"),
        lenient_long(F.col("_namespace")).alias("namespace"),
        lenient_long(F.col("_length_old")).alias("length_old"),
        lenient_long(F.col("_length_new")).alias("length_new"),
        F.col("_ingested_at").alias("ingested_at"),
    )
    typed = kinded.select(*keep, F.inline(F.array(columns)))
    return typed.select(
        *keep, *ENRICHED_COLUMNS[:12],
        byte_delta(F.col("length_new"), F.col("length_old")).alias("bytes_changed"),
        "ingested_at",
    )


def reject_reason(event_id: Column, event_time: Column, wiki: Column) -> Column:
    """The first failing validation rule, or null for a valid row."""
    return (
        F.when(event_id.isNull() | (event_id == ""), F.lit(REASON_MISSING_ID))
        .when(event_time.isNull(), F.lit(REASON_BAD_TIME))
        .when(wiki.isNull() | (wiki == ""), F.lit(REASON_MISSING_WIKI))
    )
