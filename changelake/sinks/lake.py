"""Partitioned Parquet tables whose writes are all or nothing.

A table is a folder of immutable versions, each written by one job::

    version=<id>/dt=.../hour=.../part-*.parquet
    _current/<number>

The highest numbered file in ``_current`` lists which versions hold each
partition. A write adds new versions first and that file last, so a reader, or
a run that repeats an interrupted one, sees the table before or after a write
and never in between. One writer at a time is assumed.

Tables that change together share one ``_current`` in the folder above them, so
that a write shows in all of them or in none.

Versions that are no longer listed stay until :func:`vacuum` deletes them. It
spares those that a reader has pinned, and everything that another run wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changelake.sinks import fs


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite", order: list[str] | None = None) -> None:
    """Write ``df`` as Parquet under ``path``, one folder per partition value.

    Rows are rebalanced on the partition columns first, so each partition
    gets few files instead of one per task, while adaptive execution still
    splits a partition too big for one task.  ``overwrite`` replaces only
    the partitions present in ``df`` (dynamic partition overwrite).  Rows of
    each file follow ``order`` where it is given.
    """
    rows = df.hint("rebalance", *partition_by)
    (
        (rows.sortWithinPartitions(*partition_by, *order) if order else rows)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


Partitions = dict[str, list[str]]
# Version folders that this process wrote, which are all that it may delete.
_written: set[str] = set()


def _current(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of the last write, and what it lists: the versions of each partition,
    or for tables that change together, those of each table."""
    numbers = [int(name) for name in fs.list_files(spark, f"{path}/_current") if name.isdigit()]
    return (max(numbers), _listed(spark, path, max(numbers))) if numbers else (0, {})


def _listed(spark: SparkSession, path: str, number: int) -> dict:
    return json.loads(fs.read_text(spark, f"{path}/_current/{number}"))


def _publish(spark: SparkSession, path: str, number: int, listed: dict) -> None:
    fs.write_text(spark, f"{path}/_current/{number + 1}", json.dumps(listed))


def _add_version(df: DataFrame, path: str, partition_by: list[str], order: list[str] | None = None) -> tuple[str, list[str]]:
    """Write ``df`` as a version that nobody reads yet; returns its id and the
    partitions in it."""
    version = uuid.uuid4().hex[:12]
    folders = [f"{path}/version={version}"]
    _written.add(folders[0])
    write_partitioned(df, folders[0], partition_by, order=order)
    for _ in partition_by:
        folders = [inner for folder in folders for inner in fs.list_dirs(df.sparkSession, folder)]
    return version, [folder.split(f"version={version}/", 1)[1] for folder in folders if "=" in folder.rsplit("/", 1)[1]]


def _read(spark: SparkSession, path: str, schema: T.StructType, partitions: Partitions) -> DataFrame:
    folders = [f"{path}/version={version}/{partition}" for partition, versions in partitions.items() for version in versions]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*folders).select(*schema.fieldNames())


def read_lake_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows as of its last finished write; an absent table is empty."""
    return _read(spark, path, schema, _current(spark, path)[1])


def replace_by_key(
    df: DataFrame, path: str, schema: T.StructType, keys: list[str], partition_by: list[str] = ["dt", "hour"], order: list[str] | None = None
) -> None:
    """Land ``df`` so that its rows replace all earlier rows with the same
    ``keys``, which include the partition columns, and leave the others alone.
    Each file written has its rows in ``order`` where that is given.

    Partitions where no key comes back only grow by the new files. In the rest,
    the old rows that stay are written anew. Only partition names reach the
    driver."""
    path = path.rstrip("/")
    number, partitions = _current(df.sparkSession, path)
    _publish(df.sparkSession, path, number, _replaced(df, path, schema, keys, partition_by, order, partitions))


def _replaced(
    df: DataFrame, path: str, schema: T.StructType, keys: list[str], partition_by: list[str], order: list[str] | None, partitions: Partitions
) -> Partitions:
    """Write what :func:`replace_by_key` needs; returns the partitions to publish."""
    spark = df.sparkSession
    version, touched = _add_version(df.select(*schema.fieldNames()), path, partition_by, order)
    shared = [p for p in touched if p in partitions]
    if shared:
        new = _read(spark, path, schema, {p: [version] for p in shared}).select(*keys).distinct()
        old = _read(spark, path, schema, {p: partitions[p] for p in shared})
        again = old.join(new, keys, "left_semi").select(*partition_by).distinct().collect()
        clashing = ["/".join(f"{name}={value}" for name, value in row.asDict().items()) for row in again]
        if clashing:
            old = _read(spark, path, schema, {p: partitions[p] for p in clashing})
            rest, left = _add_version(old.join(new, keys, "left_anti").select(*schema.fieldNames()), path, partition_by, order)
            partitions = partitions | {p: [rest] if p in left else [] for p in clashing}
    return partitions | {p: [*partitions.get(p, []), version] for p in touched}


@dataclass
class TableWrite:
    """New rows of one table, for :func:`replace_together`."""

    rows: DataFrame
    schema: T.StructType
    keys: list[str]
    order: list[str] | None = None


def replace_together(spark: SparkSession, folder: str, writes: dict[str, TableWrite], partition_by: list[str] = ["dt", "hour"]) -> None:
    """Land rows in several tables of ``folder``, each as :func:`replace_by_key`
    does, so that readers see all of them or none."""
    folder = folder.rstrip("/")
    number, tables = _current(spark, folder)
    for name, write in writes.items():
        tables[name] = _replaced(write.rows, f"{folder}/{name}", write.schema, write.keys, partition_by, write.order, tables.get(name, {}))
    _publish(spark, folder, number, tables)


def rewrite_together(spark: SparkSession, folder: str, writes: dict[str, TableWrite], partition_by: list[str] = ["dt", "hour"]) -> None:
    """Replace several tables of ``folder`` as a whole, all at once."""
    folder = folder.rstrip("/")
    number, tables = _current(spark, folder)
    for name, write in writes.items():
        version, written = _add_version(write.rows.select(*write.schema.fieldNames()), f"{folder}/{name}", partition_by, write.order)
        tables[name] = {p: [version] for p in written}
    _publish(spark, folder, number, tables)


def read_together(spark: SparkSession, folder: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Tables of ``folder`` by name, all as of the same write."""
    folder = folder.rstrip("/")
    tables = _current(spark, folder)[1]
    return {name: _read(spark, f"{folder}/{name}", schema, tables.get(name, {})) for name, schema in schemas.items()}


def compact(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] = ["dt", "hour"]) -> None:
    """Rewrite every partition into few, larger files, without other changes."""
    path = path.rstrip("/")
    number, partitions = _current(spark, path)
    version, written = _add_version(_read(spark, path, schema, partitions), path, partition_by)
    _publish(spark, path, number, {p: [version] for p in written})


def partition_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the table's partitions, such as ``dt=2026-03-02/hour=05``."""
    return sorted(_current(spark, path.rstrip("/"))[1])


def partition_folders(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """The folders that hold the rows of the named partitions."""
    path = path.rstrip("/")
    partitions = _current(spark, path)[1]
    return [f"{path}/version={version}/{name}" for name in names for version in partitions.get(name, [])]


def replace_partitions(df: DataFrame, path: str, schema: T.StructType, gone: list[str], partition_by: list[str] = ["dt", "hour"]) -> None:
    """Land ``df`` as new partitions in place of those named in ``gone``."""
    path = path.rstrip("/")
    number, partitions = _current(df.sparkSession, path)
    version, written = _add_version(df.select(*schema.fieldNames()), path, partition_by)
    _publish(df.sparkSession, path, number, {p: v for p, v in partitions.items() if p not in gone} | {p: [version] for p in written})


def drop_partitions(spark: SparkSession, path: str, expired: set[str]) -> None:
    """Take partitions (such as ``dt=2026-03-02/hour=05``) out of the table. Their
    files stay until :func:`vacuum` deletes them."""
    path = path.rstrip("/")
    number, partitions = _current(spark, path)
    if expired & partitions.keys():
        _publish(spark, path, number, {p: versions for p, versions in partitions.items() if p not in expired})


@contextmanager
def pinned(spark: SparkSession, path: str, schema: T.StructType) -> Iterator[DataFrame]:
    """The table's rows as of now. No file of theirs is deleted before the block
    ends, whatever is written or expires meanwhile."""
    path = path.rstrip("/")
    pin = f"{path}/_readers/{uuid.uuid4().hex}"
    number, _ = _current(spark, path)
    fs.write_text(spark, pin, str(number))
    try:
        # A vacuum that began before the pin knows only later writes.
        while (latest := _current(spark, path)[0]) != number:
            fs.delete(spark, pin)
            pin, number = f"{path}/_readers/{uuid.uuid4().hex}", latest
            fs.write_text(spark, pin, str(number))
        yield _read(spark, path, schema, _listed(spark, path, number) if number else {})
    finally:
        fs.delete(spark, pin)


def _folders(listed: dict) -> Iterator[str]:
    """The partition folders that a write lists, relative to its own."""
    for name, inner in listed.items():
        if isinstance(inner, dict):
            yield from (f"{name}/{folder}" for folder in _folders(inner))
        else:
            yield from (f"version={version}/{name}" for version in inner)


def vacuum(spark: SparkSession, path: str, partition_by: list[str] = ["dt", "hour"]) -> list[str]:
    """Delete the files of partitions that neither the table, or tables that change
    together, nor a pinned reader lists any more; returns their folders.

    It counts as a writer. Only versions that this process wrote are touched. A
    reader that pinned nothing can fail if it began before the last write."""
    path = path.rstrip("/")
    number, listed = _current(spark, path)
    if not number:
        return []
    pins = {int(fs.read_text(spark, f"{path}/_readers/{name}")) for name in fs.list_files(spark, f"{path}/_readers") if not name.startswith(".")}
    in_use = {f"{path}/{folder}" for lists in [listed, *(_listed(spark, path, n) for n in pins - {0, number})] for folder in _folders(lists)}
    deleted = []
    for version in sorted(v for v in _written if v.startswith(path + "/")):
        folders = [version]
        for _ in partition_by:
            folders = [f"{folder}/{name}" for folder in folders for name in fs.list_names(spark, folder) if "=" in name]
        unused = [folder for folder in folders if folder not in in_use]
        if len(unused) == len(folders):
            fs.delete(spark, version)
            _written.discard(version)
        else:
            for folder in unused:
                fs.delete(spark, folder)
        deleted += unused
    return deleted


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all data files under a table, listed or not."""
    versions = [folder for folder in fs.list_dirs(spark, path) if "/version=" in folder]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*versions).select(*schema.fieldNames())
