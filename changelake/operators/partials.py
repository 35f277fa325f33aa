"""Per-minute, per-wiki partial aggregates and their rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import tumbling_window
from changelake.schemas import MEASURES


def measure_columns() -> list[Column]:
    """The six additive measures over a group of kept events.  Byte sums are
    0, not null, when every delta in the group is null."""
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_type") == "edit").alias("edit_count"),
        F.count_if(F.col("event_type") == "new").alias("new_page_count"),
        F.count_if(F.col("is_bot")).alias("bot_count"),
        F.coalesce(F.sum("bytes_changed"), F.lit(0)).cast("bigint").alias("total_bytes_changed"),
        F.coalesce(F.sum(F.abs("bytes_changed")), F.lit(0)).cast("bigint").alias("abs_bytes_changed"),
    ]


def measure_changes(change: str = "change") -> list[Column]:
    """How the six measures change when events come (``change`` 1) and go (-1)."""
    by = F.col(change)
    changed = {
        "event_count": by, "edit_count": F.when(F.col("event_type") == "edit", by), "new_page_count": F.when(F.col("event_type") == "new", by),
        "bot_count": F.when(F.col("is_bot"), by), "total_bytes_changed": F.col("bytes_changed") * by, "abs_bytes_changed": F.abs("bytes_changed") * by,
    }
    return [F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in changed.items()]


def with_window(df: DataFrame, seconds: int = 60, ts: str = "event_time") -> DataFrame:
    return df.withColumn("window_start", tumbling_window(F.col(ts), seconds))


def rollup(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum the six measures of partial rows per ``keys`` (window and wiki by
    default): the final per-minute metrics."""
    keys = keys or ["window_start", "wiki"]
    return partials.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
