"""What the corpus operators share: intermediate tables and id handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.session import fresh_dir

BLANKS = " \t\n\x0b\x0c\r"


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    This computes it once, cuts its lineage, and leaves nothing that a lost
    executor could take away."""
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

