"""Histories against plain Python over the same rows, the files they leave unread,
and the rollup's shares."""

import glob
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from changelake.operators.partials import rollup
from changelake.plans import history
from changelake.plans.envelopes import envelope_ingest
from changelake.plans.lake import backfill_ingest, ndjson_landing
from changelake.schemas import ENRICHED, ENRICHED_COLUMNS, EVENTS
from changelake.sinks import rollup as shares
from changelake.sources.tables import read_table

DAY = datetime(2026, 2, 20, tzinfo=timezone.utc)


def new_folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def rows(df):
    return sorted(map(str, df.collect()))


def test_one_wiki_reads_few_files(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "landed_events")
    path = new_folder("events")
    history.write_by_wiki(events, path, rows_per_file=100)
    for wiki, days in (("enwiki", 2), ("enwiki", 0), ("dewiki", 30), ("nowhere", 30)):
        found = history.look_up(spark, path, EVENTS, wiki, DAY, DAY + timedelta(days=days))
        want = events.where((F.col("wiki") == wiki) & (F.col("event_time") >= DAY) & (F.col("event_time") < DAY + timedelta(days=days)))
        assert rows(found.rows) == rows(want)
        assert found.files_read + found.files_skipped == len(glob.glob(path + "/files/*.parquet"))
        assert found.files_read <= found.files_skipped / 3
        assert set(found.rows.inputFiles()) <= {f"file://{name}" for name in glob.glob(path + "/files/*.parquet")}
    assert history.wiki_history(spark, os.path.join(data_root, "odd")).columns == events.columns


def test_united_history_keeps_the_first_copy(spark):
    def event(event_id, ingested, wiki="w", title=None):
        row = dict.fromkeys(ENRICHED_COLUMNS) | {"event_id": event_id, "event_time": DAY, "wiki": wiki, "title": title, "ingested_at": ingested}
        return tuple(row.values())

    table = lambda *events: spark.createDataFrame(events, ENRICHED)
    found = history.unite_sources({
        "b": table(event("1", DAY, title="x"), event("1", DAY), event("2", None), event("3", DAY, title="late"), event("", DAY), event("5", DAY, wiki="")),
        "a": table(event("1", DAY, title="a"), event("2", DAY + timedelta(1)), event("3", DAY - timedelta(1), title="early"), event(None, DAY)),
    })
    assert {(r.event_id, r.title, r.source, r.sources) for r in found.collect()} == {("1", "a", "a", 2), ("2", None, "a", 2), ("3", "early", "a", 2)}


def test_history_has_every_event_of_every_source(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.event_id: r for r in history.change_history(spark, folder).collect()}
    sources = {}
    landed = {"landed_events": read_table(spark, folder, "landed_events"), "change_feed": backfill_ingest(spark, folder),
              "feed_envelopes": envelope_ingest(spark, folder), "delivery_lines": ndjson_landing(spark, folder)}
    for name, events in landed.items():
        for r in events.where("event_id != '' and wiki != '' and event_time is not null").select("event_id", "ingested_at").collect():
            sources.setdefault(r.event_id, {}).setdefault(name, []).append(r.ingested_at)
    assert sources.keys() <= found.keys()
    for event_id, own in sources.items():
        r = found[event_id]
        assert len(own) <= r.sources <= len(own) + 1
        if r.source != "sse_captures":
            assert r.ingested_at == min((t for times in own.values() for t in times if t), default=None)
    assert {r.source for r in found.values() if r.event_id not in sources} == {"sse_captures"}


def test_merging_an_hour_rewrites_no_other(spark, data_root):
    partials = read_table(spark, os.path.join(data_root, "sf0.001"), "landed_partials").where("dt >= '2026-02-26'").persist()
    files = lambda: set(glob.glob(root + "/version=*/*/*/*.parquet"))
    root, days = new_folder("rollup"), sorted({r.dt for r in partials.select("dt").distinct().collect()})
    shares.merge_partitions(spark, root, partials.where(F.col("dt") < days[-1]))
    shares.fold_days(spark, root, before=days[-1])
    before = files()
    hours = sorted({r.hour for r in partials.where(F.col("dt") == days[-1]).select("hour").distinct().collect()})
    for hour in (hours[0], hours[0], *hours[1:]):
        shares.merge_partitions(spark, root, partials.where((F.col("dt") == days[-1]) & (F.col("hour") == hour)))
    assert {name.split("/dt=")[1][:10] for name in files() - before} == {days[-1]}
    shares.merge_partitions(spark, root, partials.where(F.col("dt") == days[0]))
    assert rows(shares.read_rollup(spark, root)) == rows(rollup(partials))
    assert shares.merged_partitions(spark, root) == [*(f"dt={d}/hour=all" for d in days[:-1]), *(f"dt={days[-1]}/hour={h}" for h in hours)]
