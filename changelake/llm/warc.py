"""Web archives: a Spark data source that writes and reads WARC files.

Each record is a gzip member of its own, so a file can be read from any place.
A reading task gets a range of bytes, looks for the mark that starts a gzip
member, and decodes what follows; only a member that opens with a WARC header
counts. A task reads every record that starts inside its range to the end, also
past the range, so no record is lost or read twice."""

from __future__ import annotations

import base64
import datetime
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from changelake.llm.common import saved
from changelake.session import fresh_dir
from changelake.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, a URI or an absolute local path."""
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and "://" not in path else path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(row: dict, date: str) -> bytes:
    """One record as a gzip member. A record with refers_to is a revisit: it
    keeps the HTTP head, and so the length, of a payload stored elsewhere."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block) + (0 if revisit else len(payload))),
    }
    lines = [f"{name}: {' '.join(value.split())}" for name, value in head.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + (b"" if revisit else payload) + b"\r\n\r\n"
    for level in (6, 9, 1):
        packer = zlib.compressobj(level, wbits=31)
        member = packer.compress(record) + packer.flush()
        if MAGIC not in member[1:]:  # else try for bytes that hold no second mark
            break
    return member


def decode_record(record: bytes) -> dict:
    """The fields of one unpacked record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    inner = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:] if ": " in line)
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(inner["Content-Length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _member(source: pa.NativeFile, data: bytearray, at: int) -> tuple[bytes, int] | None:
    """The content and the length of the gzip member at ``data[at]``, or None if
    no WARC record starts there. Reads on from ``source`` as needed."""
    unpacker, parts, used = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        if used >= len(data):
            more = source.read(CHUNK)
            if not more:
                return None
            data += more
        piece = bytes(data[used : used + CHUNK])
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            return None
        used += len(piece) - len(unpacker.unused_data)
        if sum(map(len, parts[:8])) >= 5 and not b"".join(parts[:8]).startswith(b"WARC/"):
            return None
    record = b"".join(parts)
    return (record, used - at) if record.startswith(b"WARC/") else None


def records_in(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start in bytes ``start`` to ``end`` of an archive."""
    source.seek(start)
    data, base, at = bytearray(), start, 0
    while True:
        while (found := data.find(MAGIC, at)) < 0:
            at = max(at, len(data) - len(MAGIC) + 1)
            more = source.read(CHUNK) if base + at < end else b""
            if not more:
                return
            data += more
        if base + found >= end:
            return
        member = _member(source, data, found)
        if member:
            yield member[0]
        at = found + (member[1] if member else 1)
        if at > CHUNK:
            del data[:at]
            base, at = base + at, 0


@dataclass
class Range(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.step = options["path"], int(options.get("rangebytes", 16 << 20))

    def partitions(self) -> list[Range]:
        store, folder = open_store(self.folder)
        files = [f for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file and not f.base_name.startswith(("_", "."))]
        return [Range(f.path, a, min(a + self.step, f.size)) for f in files for a in range(0, f.size, self.step)] or [Range("", 0, 0)]

    def read(self, part: Range) -> Iterator[pa.RecordBatch]:
        if not part.path:
            return
        store, _ = open_store(self.folder)
        rows, size = [], 0
        with store.open_input_file(part.path) as source:
            for record in records_in(source, part.start, part.end):
                rows.append(decode_record(record))
                size += len(record)
                if size > 4 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, FIELDS)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, FIELDS)


FIELDS = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in SCHEMA.split(", "))])


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file of its own; the files of the tasks that
    counted get their names when all are done. So a task may be run again."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.date = options.get("date") or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_store(self.folder)
        store.create_dir(folder, recursive=True)
        path = posixpath.join(folder, f"_{uuid.uuid4().hex}")
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(encode_record(row, self.date))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.folder)
        for number, message in enumerate(filter(None, messages)):
            name = posixpath.basename(message.path)[1:9]
            store.move(message.path, posixpath.join(folder, f"part-{number:05d}-{name}.warc.gz"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_store(self.folder)
        for message in filter(None, messages):
            store.delete_file(message.path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` after registration. The option
    rangeBytes sets how many bytes of an archive one task scans."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def write_archive(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Archive ``pages`` (page_id, url, html) as one record each.

    Of pages with equal html in UTF-8, that with the smallest page_id holds it
    and the others refer to it. Null html is empty; a null url is left out;
    pages without an id are written with an empty one. Other columns are
    ignored. An empty table gives an empty folder."""
    spark.dataSource.register(WarcSource)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # Saved first, so that a body of very many pages can be split over tasks in the join.
    joined = pages.join(saved(spark, first.select("sha1", "first_id"), "shared-bodies"), "sha1", "left")
    uri = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = joined.select(
        uri("page_id").alias("record_id"),
        F.lit(None).cast("string").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")) & F.col("first_id").isNotNull(), uri("first_id")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with its payload."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(folder)


def page_of(uri: str) -> Column:
    return F.expr(f"try_cast(substring({uri}, {len('urn:page:') + 1}) as bigint)")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    folder = fresh_dir(spark, "archive")
    write_archive(spark, read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
