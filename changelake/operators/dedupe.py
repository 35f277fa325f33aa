"""First-wins de-duplication of events by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row of each key group by ``order`` (ascending).

    ``row_number() == 1`` over a keyed window is planned as a window group
    limit that already keeps one row per group before the shuffle, so a key
    with very many copies never moves them all to one task.
    ``dropDuplicates`` would keep an arbitrary copy instead of the first.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def mark_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``first``: whether a row is the first of its key group by ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("first", F.row_number().over(window) == 1)
