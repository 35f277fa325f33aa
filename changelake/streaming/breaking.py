"""Pages that several people suddenly edit, found while it happens.

A change is hot if enough different people edited its page shortly before. Hot
changes that follow each other closely form a burst. A trigger looks again at the
pages and days its changes can affect, and at no others. So late events and
corrected copies extend, join, split or withdraw bursts already published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.plans.events import sessionize
from changelake.plans.feed import FeedBatches
from changelake.schemas import ENRICHED, FEED
from changelake.session import configure, fresh_dir
from changelake.sinks.lake import read_lake_table, replace_by_key
from changelake.sources.tables import stream_table
from changelake.streaming.once import ChangeLog, follow

COPY = T.StructType([FEED["seq"], *(ENRICHED[name] for name in ("event_id", "event_time", "event_type", "wiki", "title", "user", "is_bot"))])
PAGE = ["wiki", "title"]
PART = T.StructType().add("wiki", "string").add("title", "string").add("user", "string").add("event_time", "timestamp").add("n", "long").add("next_hot", "timestamp").add("day", "string")


def _day(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


def _nearby(changes: DataFrame, value: Column, name: str, seconds: int, ahead: bool) -> DataFrame:
    """Add ``value``, an aggregate over the page's changes up to ``seconds`` before
    each change, or after it if ``ahead``.

    A page's time is cut into cells of that length, and a change is also sent to
    the one neighbour that looks at it, so a very busy page is spread over many tasks."""
    width = seconds * 1_000_000
    own = F.floor(F.unix_micros("event_time") / F.lit(width))
    frame = (0, width) if ahead else (-width, 0)
    near = Window.partitionBy(*PAGE, "_cell").orderBy(F.unix_micros("event_time")).rangeBetween(*frame)
    spread = changes.withColumn("_own", own).withColumn("_cell", F.explode(F.array("_own", F.col("_own") + (-1 if ahead else 1))))
    return spread.withColumn(name, value.over(near)).where("_cell = _own").drop("_cell", "_own")


def parts_of_bursts(changes: DataFrame, editors: int, seconds: int) -> DataFrame:
    """The changes (wiki, title, user, event_time) that belong to a burst: those with
    a hot change at most ``seconds`` later. ``next_hot`` is the first of these."""
    people = _nearby(changes, F.collect_set("user"), "people", seconds, ahead=False)
    hot = people.withColumn("hot", F.when(F.size("people") >= editors, F.col("event_time"))).drop("people")
    return _nearby(hot, F.min("hot"), "next_hot", seconds, ahead=True).where("next_hot is not null").drop("hot")


def update_parts(changes: DataFrame, log: ChangeLog, path: str, editors: int, seconds: int) -> None:
    """Find the parts of bursts anew for all pages and days that ``changes`` affect."""
    reach = F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {seconds})")
    days = F.array_distinct(F.array(*(_day(t) for t in (F.col("event_time") - reach, F.col("event_time"), F.col("event_time") + reach))))
    touched = changes.where("title is not null").select(*PAGE, F.explode(days).alias("day")).distinct().persist()
    try:
        around = [str(r.day) for r in touched.select(F.explode(F.expr("transform(array(-1, 0, 1), d -> date_add(day, d))")).alias("day")).distinct().collect()]
        if not around:
            return
        people = log.read().where(F.col("day").isin(around) & F.expr("event_type in ('edit', 'new') and not is_bot and user is not null"))
        held = people.join(touched.select(*PAGE).distinct(), PAGE, "left_semi").groupBy(*PAGE, "user", "event_time").agg(F.sum("change").alias("n")).where("n > 0")
        parts = parts_of_bursts(held, editors, seconds).withColumn("day", _day(F.col("event_time")))
        # Pages without a burst on a day keep one empty row, which replaces an earlier burst.
        replace_by_key(touched.join(parts, [*PAGE, "day"], "left"), path, PART, [*PAGE, "day"], ["day"])
    finally:
        touched.unpersist()


def read_bursts(spark: SparkSession, root: str, seconds: int = 1800) -> DataFrame:
    """All bursts as of the last trigger."""
    parts = read_lake_table(spark, root + "/parts", PART).where("next_hot is not null").withColumn("page", F.struct(*PAGE))
    numbered = sessionize(parts.select("page", "next_hot").distinct(), "page", "next_hot", seconds, tie="next_hot")
    return parts.join(numbered, ["page", "next_hot"]).groupBy(*PAGE, "_session").agg(
        F.min("next_hot").alias("alert_at"), F.max("next_hot").alias("last_at"), F.count_distinct("user").alias("editors"), F.sum("n").alias("changes")
    ).drop("_session")


def breaking_pages(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_trigger: int | None = None, editors: int = 3, seconds: int = 1800) -> DataFrame:
    """Bursts of changes to a page by at least three people within half an hour, from
    the feed as a stream. Bots don't count, and each event counts once. With the
    ``root`` of an earlier run, the stream goes on where that ended."""
    configure(spark)
    root = root or fresh_dir(spark, "breaking")
    log = ChangeLog(spark, root + "/changes", COPY)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        update_parts(log.add(batch, epoch_id), log, root + "/parts", editors, seconds)

    valid = FeedBatches(stream_table(spark, tables_dir, "change_feed", files_per_trigger)).valid
    follow(valid.select(*COPY.fieldNames()), ["seq"], root + "/_checkpoints/once", publish)
    return read_bursts(spark, root, seconds)
