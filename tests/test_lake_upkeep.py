"""Tables that change together, readers that hold on to files, and upkeep that
really deletes the rest."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.plans import feed, lake
from changelake.schemas import EVENTS
from changelake.sinks import fs
from changelake.sinks import lake as tables
from changelake.sinks.ingest import land, read_snapshot
from changelake.sources.tables import read_table
from changelake.streaming.jobs import batch_outcomes, stream_ingest_into

SCHEMA = T.StructType().add("name", "string").add("n", "long").add("dt", "string").add("hour", "string")


def rows(df):
    return sorted(map(tuple, df.collect()))


def new_folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def data_files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_pinned_reader_finishes_before_its_files_go(spark):
    path = new_folder("table") + "/t"
    table = lambda values, hour="05": spark.createDataFrame([(*v, "2026-03-02", hour) for v in values], SCHEMA)
    tables.replace_by_key(table([("a", 1), ("b", 2)]), path, SCHEMA, ["dt", "hour", "name"])
    tables.replace_by_key(table([("z", 1)], "06"), path, SCHEMA, ["dt", "hour", "name"])
    with tables.pinned(spark, path, SCHEMA) as reader:
        before = data_files(path)
        tables.replace_by_key(table([("b", 9)]), path, SCHEMA, ["dt", "hour", "name"])
        tables.drop_partitions(spark, path, {"dt=2026-03-02/hour=06"})
        assert tables.vacuum(spark, path) == []
        assert [r[:2] for r in rows(reader)] == [("a", 1), ("b", 2), ("z", 1)]
    assert len(tables.vacuum(spark, path)) == 2
    assert not before & data_files(path)
    assert [r[:2] for r in rows(tables.read_lake_table(spark, path, SCHEMA))] == [("a", 1), ("b", 9)]
    assert rows(tables.stored_rows(spark, path, SCHEMA)) == rows(tables.read_lake_table(spark, path, SCHEMA))
    assert tables.vacuum(spark, path) == [] and tables.vacuum(spark, os.path.dirname(path)) == []


def test_files_of_other_runs_stay(spark, monkeypatch):
    path = new_folder("table") + "/t"
    table = spark.createDataFrame([("a", 1, "2026-03-02", "05")], SCHEMA)
    monkeypatch.setattr(tables, "_written", set())
    tables.replace_by_key(table, path, SCHEMA, ["dt", "hour"])
    monkeypatch.setattr(tables, "_written", set())
    tables.replace_by_key(table, path, SCHEMA, ["dt", "hour"])
    assert tables.vacuum(spark, path) == [] and len(data_files(path)) == 2


def test_a_stop_between_two_tables_shows_nothing(spark, data_root, monkeypatch):
    whole = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    first, second = whole.where("batch_no % 2 = 0"), whole.where("batch_no % 2 = 1")
    root = new_folder("lake")
    land(feed.FeedBatches(first), root)
    before = [rows(df) for df in vars(read_snapshot(spark, root)).values()]
    real, calls = tables._add_version, []

    def stops(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise InterruptedError
        return real(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_add_version", stops)
        with pytest.raises(InterruptedError):
            land(feed.FeedBatches(second), root)
    assert [rows(df) for df in vars(read_snapshot(spark, root)).values()] == before
    land(feed.FeedBatches(second), root)
    outcomes = {r.batch_no: r for r in batch_outcomes(spark, root).collect()}

    summary = {r.batch_no: r for r in feed.FeedBatches(whole).summary.withColumn("slot", F.date_format("processed_at", "yyyy-MM-dd HH")).collect()}
    assert outcomes.keys() == summary.keys()
    for batch_no, found in outcomes.items():
        batch = summary[batch_no]
        later = any(b.batch_no > batch_no and (b.batch_id, b.slot) == (batch.batch_id, batch.slot) for b in summary.values())
        status = "empty" if not batch.enriched else "replaced" if later else "landed"
        counts = (batch.enriched, batch.windows) if status == "landed" else (0, 0)
        assert (found.status, found.event_rows, found.partial_rows) == (status, *counts)


def test_a_stream_lands_what_one_write_lands(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), new_folder("lake")
    stream_ingest_into(spark, folder, root)
    streamed = rows(batch_outcomes(spark, root))
    land(feed.feed_batches(spark, folder), root)
    assert rows(batch_outcomes(spark, root)) == streamed


def test_upkeep_leaves_the_rows_in_use_and_no_others(spark, data_root):
    folder = os.path.join(data_root, "odd")
    count = lambda name, condition: {(r.dt, r.hour): r["count"] for r in read_table(spark, folder, name).where(condition).groupBy("dt", "hour").count().collect()}
    found = lake.lake_maintenance(spark, folder).collect()
    assert {(r.dt, r.hour): r.rows for r in found if r.table_name == "events"} == count("landed_events", "dt >= '2026-02-18'")
    assert {(r.dt, r.hour): r.rows for r in found if r.table_name == "partials"} == count("landed_partials", "true")


def test_upkeep_done_again_changes_no_file(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "odd"), "landed_events").where("dt < '2026-02-20'")
    table = new_folder("lake") + "/events"
    lake.land_in_parts(events, table, writes=2)
    assert len(data_files(table)) > events.select("dt", "hour").distinct().count()
    lake.maintain(spark, table, lake.RETENTION_AS_OF, 30)
    first = rows(tables.stored_rows(spark, table, EVENTS).groupBy("dt", "hour").count())
    assert first and len(data_files(table)) == len(first)
    lake.maintain(spark, table, lake.RETENTION_AS_OF, 30)
    assert rows(tables.stored_rows(spark, table, EVENTS).groupBy("dt", "hour").count()) == first and len(data_files(table)) == len(first)
