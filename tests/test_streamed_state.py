"""State that streams and merges keep, against plain Python over the same rows, for
any order of arrival and after restarts."""

import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone
from math import ceil

from pyspark.sql import functions as F

from changelake.plans import feed, health, pages
from changelake.schemas import EVENTS, EVENTS_COLUMNS
from changelake.sources.tables import read_table
from changelake.streaming import breaking, jobs, sessions

GAP = timedelta(minutes=30)


def new_folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def plain_sessions(rows):
    clock = max(r["ingested_at"] for r in rows)
    first = {}
    for r in rows:
        if r["user"] is not None:
            copy = (r["ingested_at"], r["event_time"], r["user"], r["wiki"])
            first[r["event_id"]] = min(copy, first.get(r["event_id"], copy))
    users = {}
    for _, when, user, wiki in first.values():
        users.setdefault(user, []).append((when, wiki))
    found = set()
    for user, events in users.items():
        events.sort()
        cuts = [0, *(n for n in range(1, len(events)) if events[n][0] - events[n - 1][0] > GAP), len(events)]
        for a, b in zip(cuts, cuts[1:]):
            end = events[b - 1][0]
            found.add((user, events[a][0], end, b - a, len({w for _, w in events[a:b]}), clock - end <= GAP))
    return found


def landed(rng, event_id):
    """A landed event made up for the test; copies of it can differ in all fields."""
    when = datetime(2026, 3, 1, 20) + timedelta(minutes=rng.randrange(0, 900, 10))
    row = dict.fromkeys(EVENTS_COLUMNS) | {
        "event_id": str(event_id), "event_time": when, "wiki": rng.choice("ab"), "user": rng.choice(["u", "v", "w", None]), "is_bot": False, "is_minor": False,
        "ingested_at": when + timedelta(minutes=rng.randrange(3)), "batch_id": "b", "dt": "2026-03-02", "hour": "05",
    }
    return [row] + [row | {"ingested_at": when + timedelta(minutes=rng.randrange(-9, 9)), "event_time": when + timedelta(minutes=rng.choice([0, 0, 50])), "user": rng.choice(["u", "v"])} for _ in range(rng.choice([0, 0, 1, 2]))]


def test_sessions_follow_every_trigger(spark):
    rng = random.Random(4)
    rows = [row for n in range(120) for row in landed(rng, n)]
    rng.shuffle(rows)
    source, root = new_folder("tables"), new_folder("sessions")
    for part in range(3):
        spark.createDataFrame([tuple(r.values()) for r in rows[part::3]], EVENTS).coalesce(1).write.mode("append").parquet(source + "/landed_events.parquet")
        found = sessions.editor_sessions_streaming(spark, source, root)
        seen = [r for k in range(part + 1) for r in rows[k::3]]
        assert {tuple(r) for r in found.collect()} == plain_sessions(seen)
    # Everything in one trigger, and one file per trigger, end alike.
    assert {tuple(r) for r in sessions.editor_sessions_streaming(spark, source, files_per_trigger=1).collect()} == plain_sessions(rows)


def test_distinct_counts_are_corrected_by_earlier_copies(spark, data_root):
    whole = read_table(spark, os.path.join(data_root, "sf0.001"), "change_feed")
    source = new_folder("tables")
    # The later half of the feed arrives first.
    middle = whole.approxQuantile("seq", [0.5], 0)[0]
    for part in (F.col("seq") > middle, F.col("seq") <= middle):
        whole.where(part).coalesce(1).write.mode("append").parquet(source + "/change_feed.parquet")
        found = {(r.window_start, r.wiki): r[2:] for r in jobs.distinct_edits_per_minute(spark, source, source + "/state").collect()}
    first = {}
    for r in feed.FeedBatches(whole).valid.collect():
        first[r.event_id] = min(r, first.get(r.event_id, r), key=lambda r: r.seq)
    want = {}
    for r in first.values():
        size = r.bytes_changed or 0
        row = (1, r.event_type == "edit", r.event_type == "new", r.is_bot, size, abs(size))
        key = (r.event_time.replace(second=0, microsecond=0), r.wiki)
        want[key] = tuple(map(sum, zip(row, want.get(key, (0,) * 6))))
    assert found == want


def plain_bursts(rows):
    first, pages, found = {}, {}, set()
    for r in rows:
        first[r.event_id] = min(r, first.get(r.event_id, r), key=lambda r: r.seq)
    for r in first.values():
        if r.event_type in ("edit", "new") and not r.is_bot and r.title is not None and r.user is not None:
            pages.setdefault((r.wiki, r.title), []).append((r.event_time, r.user))
    for page, own in pages.items():
        between = lambda a, b: [user for when, user in own if a <= when <= b]
        hot = sorted({when for when, _ in own if len(set(between(when - GAP, when))) >= 3})
        cuts = [0, *(n for n in range(1, len(hot)) if hot[n] - hot[n - 1] > GAP), len(hot)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                users = between(hot[a] - GAP, hot[b - 1])
                found.add((*page, hot[a], hot[b - 1], len(set(users)), len(users)))
    return found


def test_bursts_follow_every_trigger(spark):
    """Changes made up for the test, dense enough for bursts across midnight; some
    come twice, with another page or time in the earlier copy."""
    rng = random.Random(9)
    lines = []
    for seq in range(700):
        when = datetime(2026, 3, 1, 18, tzinfo=timezone.utc) + timedelta(minutes=5 * rng.randrange(150))
        payload = {"meta": {"id": f"e{rng.randrange(600)}"}, "timestamp": int(when.timestamp()), "wiki": "w", "title": rng.choice("abcdef"), "user": rng.choice("uvwxyz"), "type": rng.choice(["edit", "edit", "new", "log"]), "bot": rng.random() < 0.1}
        lines.append((seq, seq // 50, when, when, "shard", "w", json.dumps(payload)))
    feed_rows = spark.createDataFrame(lines, "seq long, batch_no long, arrived_at timestamp, polled_at timestamp, shard_id string, partition_key string, payload string")
    source, root = new_folder("tables"), new_folder("bursts")
    for part in (2, 0, 1):
        feed_rows.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(source + "/change_feed.parquet")
        found = {tuple(r) for r in breaking.breaking_pages(spark, source, root).collect()}
        assert found == plain_bursts(feed.FeedBatches(read_table(spark, source, "change_feed")).valid.collect())
    assert len(found) > 10 and any(r[2].date() != r[3].date() for r in found)


def test_pages_merged_in_any_order(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "odd"), "landed_events")
    want = {}
    for r in rows.where("title is not null").collect():
        want.setdefault((r.wiki, r.title), []).append(r)
    latest = lambda own, name: max(((r.event_time, r.event_id, r.ingested_at, r[name]) for r in own if r[name] is not None), default=[None])[-1]
    want = {
        (*page, max(r.event_time for r in own), latest(own, "user"), latest(own, "length_new"),
         min((r.event_time for r in own if r.event_type == "new"), default=None), len({r.event_id for r in own}))
        for page, own in want.items()
    }
    assert {tuple(r) for r in pages.page_state(spark, os.path.join(data_root, "odd")).collect()} == want
    root = new_folder("pages")
    even = F.col("hour").cast("int") % 2 == 0
    for part in (even, even, ~even):
        pages.merge_partitions(spark, root, rows.where(part))
    pages.fold(spark, root)
    pages.merge_partitions(spark, root, rows.where(even))
    assert {tuple(r) for r in pages.read_pages(spark, root).collect()} == want


def test_latency_matches_a_plain_count(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        done, hours = {}, {}
        for r in read_table(spark, folder, "consumer_invocations").where("status = 'ok'").collect():
            end = r.started_at + timedelta(milliseconds=r.duration_ms)
            done[r.batch_no] = min(end, done.get(r.batch_no, end))
        for r in feed.feed_batches(spark, folder).kept.collect():
            end = done.get(r.batch_no)
            hours.setdefault(r.arrived_at.replace(minute=0, second=0, microsecond=0), []).append(end and (end - r.event_time).total_seconds())
        found = {r.hour_start: r[1:] for r in health.end_to_end_latency(spark, folder).collect()}
        assert found.keys() == hours.keys()
        for hour, own in hours.items():
            known = sorted(x for x in own if x is not None)
            top = (known[ceil(len(known) * 95 / 100) - 1], known[-1]) if known else (None, None)
            assert found[hour] == (len(own), len(own) - len(known), sum(x <= 60 for x in known), *top)
