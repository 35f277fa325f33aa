"""Small file-system helpers over Hadoop's FileSystem API, so the same code
works on local disks and on cluster storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it is absent."""
    return [folder.rstrip("/").rsplit("/", 1)[1] for folder in list_dirs(spark, path)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that it appears whole or not at all."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, hpath):
        raise OSError(f"cannot publish {path}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made; it may be gone already."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
