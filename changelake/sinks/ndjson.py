"""Newline-delimited JSON: export of landed events and landing of delivered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import partition_day, partition_hour, variant_field, with_parsed_json
from changelake.schemas import ENRICHED

# Time text accepted in delivered lines: seconds, with an optional fraction.
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def export_lines(events: DataFrame) -> DataFrame:
    """dt, hour and one compact JSON object per row with the 14 enriched
    columns in table order, nulls kept, times as ``yyyy-MM-dd HH:mm:ss``."""
    line = F.to_json(
        F.struct(*[F.col(c) for c in ENRICHED.fieldNames()]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    return events.select("dt", "hour", line.alias("line"))


def _kind_ok(kind: Column, raw: Column, data_type: str) -> Column:
    """Whether a present field has the JSON kind its column needs (null is
    always allowed)."""
    if data_type == "string":
        ok = kind == "STRING"
    elif data_type == "bigint":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
            kind.rlike(r"^DECIMAL\(\d+,0\)$") & ~F.coalesce(raw.rlike("[.eE]"), F.lit(False))
        )
    elif data_type == "boolean":
        ok = kind == "BOOLEAN"
    else:
        ok = kind == "STRING"
    return kind.isNull() | (kind == "VOID") | ok


def land_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into good event rows and quarantined lines.

    A good line is one JSON object whose present event fields have the
    right kind (strings, integers, true/false, and time strings with an
    optional fraction); missing fields are null and other keys are ignored.
    Returns (good rows: line_id, 14 fields, dt, hour; bad lines: line_id,
    line, error_type, dt).
    """
    fields = ENRICHED.fields
    names = [f"_v{i}" for i in range(len(fields))]
    parsed = with_parsed_json(lines, "line", "doc", ["line_id", "line", "received_at"]).withColumn(
        "_first", F.substring(F.ltrim(F.col("line"), F.lit(" \t\r\n")), 1, 1)
    )
    looked = parsed.select(
        "*", *[variant_field(F.col("doc"), f"$.{f.name}").alias(n) for n, f in zip(names, fields)]
    )
    kinds = looked.select("*", *[F.schema_of_variant(F.col(n)).alias(f"{n}_k") for n in names])
    checks = []
    values = []
    for n, f in zip(names, fields):
        kind = F.col(f"{n}_k")
        dtype = f.dataType.simpleString()
        raw = F.get_json_object(F.col("line"), f"$.{f.name}")
        ok = _kind_ok(kind, raw, dtype)
        if dtype == "timestamp":
            text = F.try_variant_get(F.col(n), "$", "string")
            ok = ok & (kind.isNull() | (kind == "VOID") | (text.rlike(TIME_TEXT) & F.try_to_timestamp(text).isNotNull()))
            value = F.try_to_timestamp(text)
        else:
            value = F.try_variant_get(F.col(n), "$", dtype)
            if dtype == "bigint":
                ok = ok & (kind.isNull() | (kind == "VOID") | value.isNotNull())
        checks.append(ok)
        values.append(value.alias(f.name))
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    error = (
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("_first") != "{", F.lit("not_object"))
        .when(~all_ok, F.lit("bad_field"))
    )
    judged = kinds.select("*", error.alias("error_type"))
    good = judged.where(F.col("error_type").isNull()).select(
        "line_id", *values,
        partition_day(F.col("received_at")).alias("dt"), partition_hour(F.col("received_at")).alias("hour"),
    )
    bad = judged.where(F.col("error_type").isNotNull()).select(
        "line_id", "line", "error_type", partition_day(F.col("received_at")).alias("dt")
    )
    return good, bad
