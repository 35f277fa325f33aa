"""Jobs over the feed and the lake, on small invented rows with results worked
out by hand."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from changelake.plans import feed, history, lake, models
from changelake.schemas import EVENTS, FEED, PARTIALS, TABLES
from changelake.sinks.ingest import land
from changelake.sinks.lake import read_lake_table, replace_by_key
from changelake.streaming import jobs

DAY = datetime(2026, 3, 2)


def at(hour, minute=0, second=0):
    return DAY + timedelta(hours=hour, minutes=minute, seconds=second)


def record(seq, batch, event_id, when, wiki="plantwiki", arrived=None, polled=None, key="plantwiki", **fields):
    """A feed row with an invented change; times are UTC."""
    payload = {"meta": {"id": event_id}, "timestamp": int((when - datetime(1970, 1, 1)).total_seconds()), "wiki": wiki, "type": "edit", **fields}
    arrived = arrived or when + timedelta(seconds=10)
    return (seq, "shard-1", key, arrived, batch, polled or at(12), json.dumps(payload))


def tables(spark, files, name="change_feed", schema=FEED):
    """A folder with one table, one file per list of rows, in this order."""
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
    return root


@pytest.fixture(scope="module")
def small_feed(spark):
    rows = [
        record(1, 1, "a", at(10)),
        record(2, 1, "b", at(10, 1), wiki="mosswiki"),
        record(3, 1, "a", at(10, 2)),
        record(4, 2, "a", at(10), arrived=at(11, 30)),
        record(5, 2, "c", at(10, 0, 59), arrived=at(11, 30), type="new"),
        (6, "shard-1", "plantwiki", at(11, 30), 2, at(12), "not json"),
        (7, "shard-1", "plantwiki", at(11, 30), 2, at(12), "{}"),
    ]
    return tables(spark, [rows])


def test_counters_over_the_whole_feed(spark, small_feed):
    assert [tuple(r) for r in feed.run_totals(spark, small_feed).collect()] == [(2, 6, 4, 1, 1, 3)]
    rate = feed.ingest_rate(spark, small_feed).first()
    assert rate.records == 6 and rate.events_per_minute == pytest.approx(6 / (89 + 50 / 60))
    reasons = {(r.hour_start.hour, r.reason): r.rows for r in feed.reject_reasons_hourly(spark, small_feed).collect()}
    assert reasons == {(11, "not json"): 1, (11, "missing event_id"): 1}
    assert [(r.seq, r.reject_reason, r.payload) for r in lake.reject_report(spark, small_feed).collect()] == [(7, "missing event_id", "{}")]


def test_events_in_several_batches(spark, small_feed):
    assert [tuple(r) for r in feed.cross_batch_duplicates(spark, small_feed).collect()] == [("a", 2, 1, 4)]
    assert [(r.wiki, r.counted, r.distinct, r.excess) for r in feed.double_count_impact(spark, small_feed).collect()] == [("plantwiki", 3, 2, 1)]
    late = feed.late_event_rollup(spark, small_feed).collect()
    assert [(r.window_start, r.wiki, r.batches, r.event_count) for r in late] == [(at(10), "plantwiki", 2, 3)]
    per_minute = {(r.wiki, r.window_start): (r.event_count, r.new_page_count) for r in feed.feed_edits_per_minute(spark, small_feed).collect()}
    assert per_minute == {("plantwiki", at(10)): (3, 1), ("mosswiki", at(10, 1)): (1, 0)}


def test_routing_and_lateness(spark, small_feed):
    assert {tuple(r) for r in feed.routing_key_mismatch(spark, small_feed).collect()} == {("plantwiki", "mosswiki", 1), ("plantwiki", None, 1)}
    late = {(r.wiki, r.hour_start.hour): tuple(r)[2:] for r in feed.late_arrival_profile(spark, small_feed).collect()}
    assert late == {("plantwiki", 10): (1, 0, 0, 0, 10), ("mosswiki", 10): (1, 0, 0, 0, 10), ("plantwiki", 11): (2, 2, 2, 0, 5400)}


def test_partials_lie_in_order(spark):
    rows = [record(1, 1, "x", at(10, 5)), record(2, 1, "y", at(10), wiki="b"), record(3, 1, "z", at(10), wiki="B"), record(4, 2, "w", at(9))]
    found = lake.ordered_partials(spark, tables(spark, [rows])).orderBy("batch_id", "position").collect()
    places = sorted([(r.position, r.window_start, r.wiki) for r in found])
    assert places == [(0, at(9), "plantwiki"), (0, at(10), "B"), (1, at(10), "b"), (2, at(10, 5), "plantwiki")]


def partial(batch, window, wiki, count, processed):
    return (window, wiki, count, count, 0, 0, 0, 0, batch, processed, processed.strftime("%Y-%m-%d"), processed.strftime("%H"))


def landed(event_id, when, wiki, batch, ingested, user="Ada", delta=None):
    """A landed event of an invented editor."""
    return (event_id, when, "edit", wiki, None, "Fern", user, False, False, 0, None, None, delta, ingested, batch, ingested.strftime("%Y-%m-%d"), ingested.strftime("%H"))


def test_partials_repair(spark):
    partials = spark.createDataFrame([partial("p", at(1), "w", 4, at(2)), partial("p", at(1), "w", 4, at(2)), partial("p", at(1), "w", 5, at(3))], PARTIALS)
    rows = [
        landed("1", at(1), "w", "p", at(2)),
        landed("1", at(1), "w", "lost", at(5), delta=7),
        landed("1", at(1), "w", "lost", at(6), delta=-9),
        landed("2", at(1, 0, 30), "w", "lost", at(5)),
    ]
    events_table = spark.createDataFrame(rows, EVENTS)
    repaired = lake.repair_partials(partials, events_table)
    found = {(r.batch_id, r.event_count, r.total_bytes_changed, r.abs_bytes_changed, r.processed_at, r.hour, r.rebuilt) for r in repaired.collect()}
    assert found == {("p", 5, 0, 0, at(3), "03", False), ("lost", 2, -9, 9, at(6), "06", True)}
    again = lake.repair_partials(repaired.drop("rebuilt"), events_table)
    assert sorted(map(tuple, again.drop("rebuilt").collect())) == sorted(map(tuple, repaired.drop("rebuilt").collect()))


def test_retention_takes_out_old_partitions_only(spark):
    table = tempfile.mkdtemp(prefix="retention-", dir="/tmp") + "/events"
    old, new = landed("1", at(1), "w", "a", at(2)), landed("2", at(1), "w", "b", at(26))
    replace_by_key(spark.createDataFrame([old, old, new], EVENTS), table, EVENTS, ["dt", "hour", "batch_id"])
    expired = lake.expire_events(spark, table, at(24 * 31).replace(tzinfo=lake.RETENTION_AS_OF.tzinfo), 30)
    assert [tuple(r) for r in expired.collect()] == [("2026-03-02", "02", 2)]
    assert [r.event_id for r in read_lake_table(spark, table, EVENTS).collect()] == ["2"]


def test_watermark_drops_late_events_and_survives_wrong_clocks(spark):
    files = [
        [record(1, 1, "a", at(10)), record(2, 1, "wrong-clock", at(500), arrived=at(10))],
        [record(3, 2, "b", at(10, 0, 30)), record(4, 2, "c", at(11))],
        [record(5, 3, "too-late", at(10, 0, 40), arrived=at(11, 1)), record(6, 3, "d", at(12))],
        [record(7, 4, "e", at(13))],
    ]
    root = tempfile.mkdtemp(prefix="watermark-", dir="/tmp")
    feed_dir = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for rows in files:
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(feed_dir + "/change_feed")
        counts = jobs.watermarked_window_counts(spark, feed_dir, root=root)
    assert {(r.window_start, r.events) for r in counts.collect()} == {(at(10), 2), (at(11), 1), (at(12), 1)}
    assert [r.event_id for r in spark.read.parquet(root + "/future").collect()] == ["wrong-clock"]


def test_watermarked_counts_keep_few_state_files(spark, small_feed):
    root, before = tempfile.mkdtemp(prefix="watermark-", dir="/tmp"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        jobs.watermarked_window_counts(spark, small_feed, root=root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    folders = [name for name in os.listdir(root + "/_checkpoints/counts/state/0") if name.isdigit()]
    assert 0 < len(folders) <= spark.sparkContext.defaultParallelism


def test_filters_do_not_repeat_the_enrichment(spark, small_feed):
    rows = feed.feed_batches(spark, small_feed).valid.where("event_time > arrived_at and wiki != ''")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.meta.id") == plan.count("$.timestamp") == 1


def counted(spark, folder):
    """The feed of ``folder``, and a counter of how often a payload is read."""
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    rows = feed.read_table(spark, folder, "change_feed")
    return feed.FeedBatches(rows.withColumn("payload", F.udf(read, "string").asNondeterministic()("payload"))), reads


def test_landing_decodes_each_payload_once(spark, small_feed):
    batches, reads = counted(spark, small_feed)
    land(batches, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    assert reads.value == 7


def test_history_decodes_each_payload_once(spark, small_feed, monkeypatch):
    batches, reads = counted(spark, small_feed)
    for name in ("landed_events", "feed_envelopes", "delivery_lines", "sse_captures"):
        spark.createDataFrame([], TABLES[name]).write.mode("overwrite").parquet(f"{small_feed}/{name}")
    monkeypatch.setattr(history, "feed_batches", lambda *_: batches)
    assert {r.event_id for r in history.change_history(spark, small_feed).collect()} == {"a", "b", "c"}
    assert reads.value == 7


def test_streamed_counts_do_not_depend_on_files(spark):
    rows = [record(1, 1, "a", at(10)), record(2, 1, "a", at(10)), record(3, 1, "b", at(10, 3)), record(4, 2, "a", at(10))]
    whole, split = tables(spark, [rows]), tables(spark, [rows[:1], rows[1:3], rows[3:]])
    for job in (jobs.distinct_edits_per_minute, jobs.sliding_activity):
        assert sorted(map(tuple, job(spark, whole).collect())) == sorted(map(tuple, job(spark, split).collect()))
    assert {r.window_start: r.event_count for r in jobs.distinct_edits_per_minute(spark, split).collect()} == {at(10): 1, at(10, 3): 1}
    counts = {r.window_start: r.events for r in jobs.sliding_activity(spark, split).collect()}
    assert counts == {at(9, 56): 2, at(9, 57): 2, at(9, 58): 2, at(9, 59): 3, at(10): 3, at(10, 1): 1, at(10, 2): 1, at(10, 3): 1}


def test_forecast_features_range_over_time(spark):
    rows = [partial("p", datetime(1970, 1, 1), "w", 9, at(2)), partial("p", at(1), "w", 4, at(2)), partial("p", at(3, 20), "w", 6, at(4))]
    found = {r.hour_start: (r.events, r.lag_1, r.lag_2, r.mean_24) for r in models.hourly_features(spark.createDataFrame(rows, PARTIALS)).collect()}
    assert len(found) == 6
    assert found[at(3)] == (6.0, 0.0, 4.0, 4 / 24) and found[at(4)] == (0.0, 6.0, 0.0, 10 / 24)


def test_forecast_beats_the_last_hour(spark, data_root):
    features = models.hourly_features(models.read_table(spark, data_root + "/sf0.1", "landed_partials"))
    split = datetime(2026, 2, 26)
    scored = models.fit_forecast(features.where(F.col("hour_start") < split)).transform(features.where(F.col("hour_start") >= split))
    error = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("events"))).alias("model"), F.avg(F.abs(F.col("lag_1") - F.col("events"))).alias("last")).first()
    assert error["model"] < error["last"]
