"""The ingest rules, on invented payloads with results worked out by hand."""

import hashlib
import json
import os
from datetime import datetime, timedelta

from changelake.operators.batches import EMPTY_BATCH_ID
from changelake.plans import feed
from changelake.plans.feed import FeedBatches
from changelake.schemas import FEED

NOON = 1_772_452_800  # 2026-03-02 12:00:00 UTC
POLLED = datetime(2026, 3, 2, 13, 59, 58)


def change(event_id, at=NOON, **fields):
    """Payload text of an invented change on a gardening wiki."""
    return json.dumps({"meta": {"id": event_id, "domain": "plants.example.org"}, "timestamp": at, "wiki": "plantwiki", "type": "edit", **fields})


def batches(spark, *payloads, polled=POLLED):
    """One batch per list of payloads, numbered from 1."""
    rows, seq = [], 0
    for number, texts in enumerate(payloads, 1):
        for text in texts:
            seq += 1
            rows.append((seq, "shard-7", "plantwiki", polled - timedelta(seconds=5), number, polled, text))
    return FeedBatches(spark.createDataFrame(rows, FEED))


def fingerprint(*ids):
    return hashlib.sha1("|".join(sorted(ids)).encode()).hexdigest()[:16]


def test_integers_are_lenient(spark):
    cases = {
        "4": 4, '"4"': 4, '" -15 "': -15, "8.9": 8, "-8.9": -8, "true": 1, "false": 0, "null": None, '"8.9"': None,
        '" "': None, '"3_000"': None, "[4]": None, "{}": None, "9223372036854775807": 2**63 - 1, "9223372036854775808": None,
    }
    texts = ['{"namespace": %s, "length": {"old": 10, "new": %s}}' % (raw, raw) for raw in cases]
    found = batches(spark, texts).received.orderBy("seq").collect()
    assert [r.namespace for r in found] == list(cases.values())
    assert [r.bytes_changed for r in found] == [None if v is None else v - 10 for v in cases.values()]


def test_flags_hold_for_every_present_value(spark):
    cases = {"true": True, '"no"': True, "2": True, "[false]": True, '{"a": 0}': True, "false": False, "0": False, '""': False, "[]": False, "{}": False, "null": False}
    texts = ['{"bot": %s, "minor": %s}' % (raw, raw) for raw in cases] + ["{}"]
    found = batches(spark, texts).received.orderBy("seq").collect()
    assert [r.is_bot for r in found] == [r.is_minor for r in found] == [*cases.values(), False]


def test_names_fall_back_and_times_are_bounded(spark):
    texts = [
        '{"meta": {"id": "", "domain": "moss.example.org"}, "id": 71, "wiki": "", "timestamp": 0}',
        '{"meta": 5, "id": "r-2", "server_name": "fern.example.org", "wiki": "fernwiki", "timestamp": "-60"}',
        '{"meta": {"id": "m"}, "wiki": "w", "timestamp": 253402300800}',
        '{"meta": {"id": "m"}, "server_name": "fern.example.org", "timestamp": 1}',
        '{"id": 0, "timestamp": null}',
        '{"id": 3, "id": 4, "wiki": "w", "timestamp": 1, "title": 9}',
    ]
    found = batches(spark, texts).received.orderBy("seq").collect()
    assert [r.event_id for r in found] == ["71", "r-2", "m", "m", None, "4"]
    assert [r.wiki for r in found] == ["moss.example.org", "fernwiki", "w", None, None, "w"]
    assert [r.domain for r in found] == ["moss.example.org", "fern.example.org", None, "fern.example.org", None, None]
    assert [r.event_time for r in found[:3]] == [datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59), None]
    assert [r.reject_reason for r in found] == [None, None, "missing/invalid event_time", "missing wiki", "missing event_id", None]
    assert found[5].title is None and {r.ingested_at for r in found} == {POLLED}


def test_only_json_is_received(spark):
    # Corrupted on purpose.
    texts = ["", "   ", '{"id": 1', '{"id": 1} {}', "nonsense", "null", "[]", "17", change("ok")]
    assert [r.seq for r in batches(spark, texts).received.orderBy("seq").collect()] == [6, 7, 8, 9]


def test_first_valid_copy_counts_once_per_batch(spark):
    copies = [change("rose", at=None), change("rose", title="Rosa"), change("rose", title="Rosa rugosa"), change("ivy")]
    found = batches(spark, copies, [change("rose", title="later")], ["{}"])
    assert [(r.batch_no, r.title) for r in found.kept.where("event_id = 'rose'").orderBy("batch_no").collect()] == [(1, "Rosa"), (2, "later")]
    summary = [(r.received, r.enriched, r.dropped, r.duplicates, r.windows, r.batch_id) for r in found.summary.orderBy("batch_no").collect()]
    assert summary == [(4, 2, 1, 1, 1, fingerprint("ivy", "rose")), (1, 1, 0, 0, 1, fingerprint("rose")), (1, 0, 1, 0, 0, EMPTY_BATCH_ID)]


def test_partials_per_minute_and_wiki(spark):
    texts = [
        change("1", NOON + 59, length={"old": 300, "new": 120}),
        change("2", NOON, type="new", bot=1, length={"old": 0, "new": 45}),
        change("3", NOON + 60, type="log"),
        change("4", NOON + 1, wiki="mosswiki", type="Edit", length={"new": 8}),
    ]
    names = ["event_count", "edit_count", "new_page_count", "bot_count", "total_bytes_changed", "abs_bytes_changed"]
    found = {(r.wiki, r.window_start.minute): tuple(r[n] for n in names) for r in batches(spark, texts).partials.collect()}
    assert found == {("plantwiki", 0): (2, 1, 1, 1, -135, 225), ("plantwiki", 1): (1, 0, 0, 0, 0, 0), ("mosswiki", 0): (1, 0, 0, 0, 0, 0)}


def test_last_batch_of_a_fingerprint_stays_in_its_processing_hour(spark):
    found = batches(spark, [change("a", title="old"), change("b")], [change("b"), change("a", title="new")], polled=datetime(2026, 3, 3, 0, 0, 2))
    assert sorted((r.event_id, r.title, r.dt, r.hour) for r in found.events.collect() if r.title) == [("a", "new", "2026-03-03", "00")]
    assert {(r.batch_no, r.window_start.day) for r in found.partials.collect()} == {(2, 2)}


def test_counts_add_up_on_generated_feeds(spark, data_root):
    for name in ("sf0.001", "odd"):
        found = feed.feed_batches(spark, os.path.join(data_root, name))
        rows = found.summary.collect()
        assert rows and all(r.received == r.enriched + r.dropped + r.duplicates for r in rows)
        assert sum(r.enriched for r in rows) == found.kept.count()
