"""Server-sent-event captures: frame the text and parse each frame's data.

A capture body is one value, so framing works on arrays inside the row
(split, filter, transform) with native higher-order functions and no
Python; events are exploded into rows only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import strict_json


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def framed(captures: DataFrame) -> DataFrame:
    """Per capture: ``frames`` (array of struct(data, has_data, ok)) for every
    frame with a data line, plus line statistics.

    Lines end at LF or CRLF and a blank line ends a frame.  ``data:`` lines
    give the rest of the line with leading blanks removed; a frame's data is
    these joined by LF.  The last frame counts without a closing blank line.
    """
    normalized = F.regexp_replace(F.col("body"), "\r\n", "\n")
    chunks = F.split(normalized, "\n\n+")

    def frame(chunk: Column) -> Column:
        data_lines = F.filter(_lines(chunk), lambda line: line.startswith("data:"))
        data = F.array_join(F.transform(data_lines, lambda line: F.regexp_replace(F.substring(line, 6, 1 << 30), r"^[ \t]+", "")), "\n")
        return F.struct(data.alias("data"), (F.size(data_lines) > 0).alias("has_data"))

    with_frames = captures.select(
        "*",
        normalized.alias("_text"),
        F.transform(chunks, frame).alias("_all"),
    )
    frames = F.filter(F.col("_all"), lambda f: f["has_data"])
    checked = F.transform(frames, lambda f: F.struct(f["data"].alias("data"), strict_json(f["data"]).isNotNull().alias("ok")))
    last_has_data = F.element_at(F.col("_all"), -1)["has_data"]
    terminated = F.col("_text").endswith("\n\n") | (F.col("_text") == "")
    return with_frames.select(
        "*",
        checked.alias("frames"),
        F.size(F.filter(_lines(F.col("_text")), lambda line: line.startswith(":"))).cast("bigint").alias("comments"),
        F.col("body").contains("\r\n").alias("crlf"),
        (F.coalesce(last_has_data, F.lit(False)) & ~terminated).alias("unterminated"),
    ).drop("_all", "_text")


def capture_events(captures: DataFrame) -> DataFrame:
    """One row per parsed event: capture_id, event_no (0-based among the
    capture's events) and payload (the frame data exactly)."""
    events = framed(captures).select(
        "capture_id", "started_at",
        F.transform(F.filter("frames", lambda f: f["ok"]), lambda f: f["data"]).alias("_events"),
    )
    return events.select("capture_id", "started_at", F.posexplode("_events").alias("event_no", "payload")).select(
        "capture_id", "started_at", F.col("event_no").cast("bigint").alias("event_no"), "payload"
    )


def capture_health(captures: DataFrame) -> DataFrame:
    stats = framed(captures)
    frames = F.size("frames").cast("bigint")
    events = F.size(F.filter("frames", lambda f: f["ok"])).cast("bigint")
    return stats.select(
        "capture_id", frames.alias("frames"), events.alias("events"), (frames - events).alias("skipped"),
        "comments", "crlf", "unterminated",
    )
