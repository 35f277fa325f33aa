"""The current state of every page, merged from change events as they land.

Each column of a page has its own latest writer. The state of one landing partition
is kept as it is: per page the latest value of each column with its time, and the ids
of its events. States combine by maximum, minimum and set union, so partitions can be
merged in any order and more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.schemas import EVENTS
from changelake.session import configure, fresh_dir
from changelake.sinks.lake import TableWrite, read_together, replace_together, rewrite_together
from changelake.sources.tables import read_table

PAGE, PARTITION = ["wiki", "title"], ["dt", "hour"]
FOLDED = "folded"


def _latest(value: T.DataType) -> T.StructType:
    return T.StructType([EVENTS["event_time"], EVENTS["event_id"], EVENTS["ingested_at"], T.StructField("value", value)])


STATE = T.StructType([
    EVENTS["wiki"], EVENTS["title"], T.StructField("last_changed_at", T.TimestampType()), T.StructField("last_user", _latest(T.StringType())),
    T.StructField("length", _latest(T.LongType())), T.StructField("created_at", T.TimestampType()), EVENTS["dt"], EVENTS["hour"],
])
MEMBERS = T.StructType([EVENTS[name] for name in (*PAGE, "event_id", *PARTITION)])
SCHEMAS = {"pages": STATE, "page_events": MEMBERS}


def page_states(events: DataFrame) -> DataFrame:
    """The state of each page in each landing partition."""
    latest = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("event_time", "event_id", "ingested_at", F.col(name).alias("value"))))
    return events.where("title is not null").groupBy(*PAGE, *PARTITION).agg(
        F.max("event_time").alias("last_changed_at"), latest("user").alias("last_user"), latest("length_new").alias("length"),
        F.min(F.when(F.col("event_type") == "new", F.col("event_time"))).alias("created_at"),
    )


def _combined(states: DataFrame) -> DataFrame:
    return states.groupBy(*PAGE).agg(*(F.max(name).alias(name) for name in ("last_changed_at", "last_user", "length")), F.min("created_at").alias("created_at"))


def merge_partitions(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Merge whole landing partitions into the page table at ``root``. The cost
    follows their rows; a partition merged before is replaced."""
    members = events.where("title is not null").select(*MEMBERS.fieldNames()).distinct()
    replace_together(spark, root, {"pages": TableWrite(page_states(events), STATE, PARTITION), "page_events": TableWrite(members, MEMBERS, PARTITION)})


def fold(spark: SparkSession, root: str) -> None:
    """Combine all merged partitions into one, which keeps reading fast."""
    tables = read_together(spark, root, SCHEMAS)
    placed = lambda rows: rows.withColumn("dt", F.lit(FOLDED)).withColumn("hour", F.lit(FOLDED))
    members = tables["page_events"].select(*PAGE, "event_id").distinct()
    rewrite_together(spark, root, {"pages": TableWrite(placed(_combined(tables["pages"])), STATE, PARTITION), "page_events": TableWrite(placed(members), MEMBERS, PARTITION)})


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page: when it was last changed, by whom, its length, when it was
    created, and the number of its changes."""
    tables = read_together(spark, root, SCHEMAS)
    changes = tables["page_events"].groupBy(*PAGE).agg(F.count_distinct("event_id").alias("changes"))
    pages = _combined(tables["pages"]).join(changes, PAGE)
    return pages.select(*PAGE, "last_changed_at", F.col("last_user.value").alias("last_user"), F.col("length.value").alias("length"), "created_at", "changes")


def page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the page table up to date with the landed events: the older days first,
    folded, then the newest."""
    configure(spark)
    root = fresh_dir(spark, "pages")
    events = read_table(spark, tables_dir, "landed_events")
    newest = events.agg(F.max("dt")).scalar()
    merge_partitions(spark, root, events.where(F.col("dt") < newest))
    fold(spark, root)
    merge_partitions(spark, root, events.where(F.col("dt") >= newest))
    return read_pages(spark, root)
