"""Lake behaviour: replays change nothing, a stream equals the batch run and
survives a restart, merges are idempotent, compaction and retention keep or
drop exactly the right rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.plans import feed, lake
from changelake.schemas import EVENTS_COLUMNS
from changelake.sinks.ingest import land, read_events, read_partials
from changelake.sources.tables import read_table
from changelake.streaming.jobs import stream_ingest_into


def _bag(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_backfill_equals_computed_events(spark, folder):
    landed = lake.backfill_ingest(spark, folder)
    assert _bag(landed, EVENTS_COLUMNS) == _bag(feed.feed_batches(spark, folder).events, EVENTS_COLUMNS)


def test_replay_changes_nothing(spark, folder):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    batches = feed.feed_batches(spark, folder)
    land(batches, root)
    events1, partials1 = _bag(read_events(spark, root)), _bag(read_partials(spark, root))
    land(feed.feed_batches(spark, folder), root)
    assert _bag(read_events(spark, root)) == events1
    assert _bag(read_partials(spark, root)) == partials1
    assert partials1 == _bag(feed.window_partials(spark, folder))


def test_stream_restart_equals_batch(spark, folder):
    # Split the feed into several files so the stream sees several micro-batches.
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    feed_df = read_table(spark, folder, "change_feed")
    feed_df.withColumn("_part", F.col("batch_no") % 4).write.partitionBy("_part").parquet(src + "/raw")
    files = []
    for part in range(4):
        part_dir = f"{src}/raw/_part={part}"
        files += [os.path.join(part_dir, f) for f in os.listdir(part_dir) if f.endswith(".parquet")]
    os.makedirs(src + "/change_feed")
    for i, f in enumerate(sorted(files)):
        os.link(f, f"{src}/change_feed/part-{i:03d}.parquet")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_ingest_into(spark, src, root, files_per_trigger=1)
    first = _bag(read_events(spark, root))
    stream_ingest_into(spark, src, root, files_per_trigger=1)
    assert _bag(read_events(spark, root)) == first
    # Batches never span files, so per-batch results equal the batch run.
    assert first == _bag(feed.feed_batches(spark, folder).events, EVENTS_COLUMNS)


def test_compaction_keeps_rows(spark, folder):
    before = _bag(read_table(spark, folder, "landed_events"), EVENTS_COLUMNS)
    assert _bag(lake.events_compaction(spark, folder), EVENTS_COLUMNS) == before


def test_retention_reports_old_partitions(spark, folder):
    expired = lake.events_retention(spark, folder).collect()
    assert expired and all(r.dt < "2026-02-18" for r in expired)
    events = read_table(spark, folder, "landed_events")
    assert sum(r.rows for r in expired) == events.where(F.col("dt") < "2026-02-18").count()


def test_ndjson_round_trip(spark, folder):
    lines = lake.ndjson_export(spark, folder)
    assert lines.count() == read_table(spark, folder, "landed_events").count()
    sample = lines.first().line
    assert sample.startswith('{"event_id":') and ", " not in sample[:40]


def test_ndjson_landing_accounts_for_every_line(spark, folder):
    good = lake.ndjson_landing(spark, folder).count()
    from changelake.sinks.ndjson import land_lines

    _, bad = land_lines(read_table(spark, folder, "delivery_lines"))
    assert good + bad.count() == read_table(spark, folder, "delivery_lines").count()
