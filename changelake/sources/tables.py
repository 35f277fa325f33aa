"""Read named Parquet tables from a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import TABLES
from changelake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``: a ``name.parquet`` file or
    folder if present, else a ``name`` folder."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base and not base.startswith("file:"):
        return candidate
    local = candidate[len("file:"):] if candidate.startswith("file:") else candidate
    return candidate if os.path.exists(local) else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; known tables get their declared
    schema so nothing is inferred."""
    configure(spark)
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files."""
    configure(spark)
    # A stream takes a single file by pattern but not by name.
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
