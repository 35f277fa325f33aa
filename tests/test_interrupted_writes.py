"""Writes that stop anywhere and run again, and batches split over triggers."""

import os
import tempfile

import pytest

from changelake.plans import feed
from changelake.schemas import EVENTS_COLUMNS
from changelake.sinks import fs
from changelake.sinks.ingest import land, read_events, read_partials
from changelake.sinks.lake import read_lake_table, replace_by_key
from changelake.sources.tables import read_table
from changelake.streaming.jobs import stream_ingest_into
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = T.StructType().add("name", "string").add("n", "long").add("dt", "string").add("hour", "string")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_stopped_replay_loses_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp") + "/t"
    table = lambda values: spark.createDataFrame([(*v, "2026-03-02", "05") for v in values], SCHEMA)
    key = ["dt", "hour", "name"]
    replace_by_key(table([("a", 1), ("b", 2), ("b", 3)]), path, SCHEMA, key)
    before = rows(read_lake_table(spark, path, SCHEMA))

    # Stop after the new rows are written, after the old ones that stay are
    # written, and just before the write is published.
    for step, call in (("list_dirs", 0), ("list_dirs", 2), ("write_text", 0)):
        real, calls = getattr(fs, step), []

        def stops(*args):
            calls.append(1)
            if len(calls) > call:
                raise InterruptedError
            return real(*args)

        with monkeypatch.context() as patch:
            patch.setattr(fs, step, stops)
            with pytest.raises(InterruptedError):
                replace_by_key(table([("b", 9)]), path, SCHEMA, key)
        assert rows(read_lake_table(spark, path, SCHEMA)) == before
    replace_by_key(table([("b", 9)]), path, SCHEMA, key)
    assert [r[:2] for r in rows(read_lake_table(spark, path, SCHEMA))] == [("a", 1), ("b", 9)]
    with pytest.raises(FileExistsError):
        fs.write_text(spark, f"{path}/_current/1", "{}")


def test_a_batch_split_over_triggers_equals_the_whole(spark, data_root):
    whole = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    source = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for part in range(3):
        own = whole.where(F.pmod("seq", F.lit(3)) == part).coalesce(1)
        own.write.mode("append").parquet(source + "/change_feed.parquet")
    lake = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_ingest_into(spark, source, lake, files_per_trigger=1)
    batches = feed.FeedBatches(whole)
    assert rows(read_events(spark, lake)) == rows(batches.events.select(*EVENTS_COLUMNS))
    land(batches, lake)
    assert rows(read_events(spark, lake)) == rows(batches.events.select(*EVENTS_COLUMNS))
    assert rows(read_partials(spark, lake)) == rows(feed.window_partials(spark, os.path.join(data_root, "sf0.001")))
