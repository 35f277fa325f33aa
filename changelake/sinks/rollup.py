"""A materialized per-minute rollup kept up to date by merging partitions.

What a landing partition (dt, hour) adds to the rollup is stored under its own name,
and reading sums it all up. So merging a partition rewrites nothing else, and merging
it again replaces its own share. The hours of a closed day are folded into one share,
after which that day is final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.partials import rollup
from changelake.schemas import PARTIALS, ROLLUP_COLUMNS
from changelake.sinks.lake import partition_names, read_lake_table, replace_by_key, replace_partitions

SHARES = T.StructType([PARTIALS[name] for name in (*ROLLUP_COLUMNS, "dt", "hour")])
WHOLE_DAY = "all"


def merged_partitions(spark: SparkSession, root: str) -> list[str]:
    """Names of the merged partitions, such as ``dt=2026-03-02/hour=05``; a folded
    day has the hour ``all``."""
    return partition_names(spark, root)


def _folded_days(spark: SparkSession, root: str) -> list[str]:
    return [name[len("dt=") : -len(f"/hour={WHOLE_DAY}")] for name in merged_partitions(spark, root) if name.endswith(f"/hour={WHOLE_DAY}")]


def merge_partitions(spark: SparkSession, root: str, partials: DataFrame) -> None:
    """Merge whole (dt, hour) partitions of partials; those of folded days are
    merged already."""
    new = partials.where(~F.col("dt").isin(_folded_days(spark, root)))
    replace_by_key(rollup(new, ["window_start", "wiki", "dt", "hour"]), root, SHARES, ["dt", "hour"])


def fold_days(spark: SparkSession, root: str, before: str) -> None:
    """Fold each day before ``before`` (yyyy-MM-dd) into one share."""
    hours = [name for name in merged_partitions(spark, root) if name[len("dt=") :] < before and not name.endswith(f"/hour={WHOLE_DAY}")]
    shares = read_lake_table(spark, root, SHARES).where((F.col("dt") < before) & (F.col("hour") != WHOLE_DAY))
    replace_partitions(rollup(shares, ["window_start", "wiki", "dt"]).withColumn("hour", F.lit(WHOLE_DAY)), root, SHARES, hours)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup(read_lake_table(spark, root, SHARES))
