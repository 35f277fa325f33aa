"""Count each event once over a whole stream, however often and late it comes.

Spark's state store keeps the first copy of every event. Where a trigger brings a
new event or an earlier copy of a known one, the change is logged: the copy that
counts from now on with ``change`` 1, and the one it replaces with -1. Sums over
the log are right for any order of arrival, and a trigger's cost follows its own
rows. Only an earlier copy makes it look up the one it replaces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.sinks import fs

PARTS = ["day", "epoch", "change"]


def first_copies(rows: DataFrame, order: list[str]) -> DataFrame:
    """Running aggregation of a stream: per event_id its first copy by ``order``
    (nulls first) and then by the other columns, when it and any copy were met,
    and the largest value that any copy has of the first column in ``order``."""
    columns = [*order, *(c for c in rows.columns if c not in (*order, "event_id"))]
    # One time for all rows of a trigger, also when that runs again.
    return rows.withColumn("met", F.current_timestamp()).groupBy("event_id").agg(
        F.min(F.struct(*columns, "met")).alias("copy"), F.min("met").alias("first_met"), F.max("met").alias("last_met"), F.max(order[0]).alias("latest")
    )


class ChangeLog:
    """The log at ``path``: one row per change, with the columns of ``schema``
    (event_id, event_time and others), partitioned by day of event_time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.columns = spark, path, schema.fieldNames()
        self.schema = T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in zip(PARTS, (T.StringType(), T.LongType(), T.IntegerType())))])

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Log what a trigger's output of :func:`first_copies` changed, and return
        it. A trigger that runs again replaces its own rows."""
        changed = batch.where("event_id is not null and copy.met = last_met").select("event_id", "copy.*", (F.col("first_met") < F.col("last_met")).alias("again")).persist()
        try:
            self._write(changed, epoch_id, 1)
            known = changed.where("again").select("event_id")
            if not known.isEmpty():
                earlier = self.read().where(F.col("epoch") < epoch_id).join(known, "event_id", "left_semi")
                held = earlier.groupBy(*self.columns).agg(F.sum("change").alias("n")).where("n > 0")
                self._write(held, epoch_id, -1)
        finally:
            changed.unpersist()
        return self.read().where(F.col("epoch") == epoch_id)

    def _write(self, rows: DataFrame, epoch_id: int, change: int) -> None:
        day = F.coalesce(F.date_format("event_time", "yyyy-MM-dd"), F.lit("none"))
        placed = rows.select(*self.columns, day.alias("day"), F.lit(epoch_id).alias("epoch"), F.lit(change).alias("change")).hint("rebalance", "day")
        # Looking up a few events then skips most of the log.
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.bloom.filter.enabled#event_id", "true")
        writer.partitionBy(*PARTS).parquet(self.path)


def follow(rows: DataFrame, order: list[str], checkpoint: str, publish: Callable[[DataFrame, int], None]) -> None:
    """Run a stream until all its input is read. ``publish`` gets each trigger's
    output of :func:`first_copies`."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            publish(batch, epoch_id)
        finally:
            batch.unpersist()

    copies = first_copies(rows, order)
    copies.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
