"""Capture framing and envelope decoding against plain Python models, on the
generated tables, plus small made-up edge cases."""

import base64
import binascii
import json
import os
import re

import pytest

from changelake.plans import captures, envelopes
from changelake.sources import sse
from changelake.sources.tables import read_table

B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def _is_json(text):
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def frames_of(body):
    lines = re.split(r"\r?\n", body)
    frames, current, data = [], [], False
    for line in lines:
        if line == "":
            if data:
                frames.append("\n".join(current))
            current, data = [], False
            continue
        if line.startswith("data:"):
            current.append(re.sub(r"^[ \t]+", "", line[5:]))
            data = True
    if data:
        frames.append("\n".join(current))
    return frames


def model_events(body):
    return [f for f in frames_of(body) if _is_json(f)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_capture_events_match_model(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    bodies = {r.capture_id: r.body for r in read_table(spark, folder, "sse_captures").collect()}
    want = sorted((cid, i, p) for cid, body in bodies.items() for i, p in enumerate(model_events(body)))
    got = sorted(tuple(r) for r in captures.sse_capture_scan(spark, folder).collect())
    assert got == want


def test_capture_health_edge_cases(spark):
    # Made-up capture text for the test: a comment, a frame split over two
    # data lines, a frame of bad JSON, CRLF line ends, an unterminated tail.
    bodies = [
        (1, ":ok\ndata: {\"a\":\ndata: 1}\n\ndata: {bad\n\ndata: [2]"),
        (2, ":ok\r\nevent: message\r\ndata: {\"b\":2}\r\n\r\n:hb\r\n"),
        (3, ""),
    ]
    df = spark.createDataFrame([(i, "c", None, b) for i, b in bodies],
                               "capture_id bigint, collector string, started_at timestamp, body string")
    health = {r.capture_id: r for r in sse.capture_health(df).collect()}
    assert (health[1].frames, health[1].events, health[1].skipped, health[1].comments) == (3, 2, 1, 1)
    assert health[1].unterminated and not health[1].crlf
    assert (health[2].frames, health[2].events, health[2].comments) == (1, 1, 2)
    assert health[2].crlf and not health[2].unterminated
    assert (health[3].frames, health[3].events) == (0, 0)
    events = sorted(tuple(r) for r in sse.capture_events(df).select("capture_id", "event_no", "payload").collect())
    assert events == [(1, 0, '{"a":\n1}'), (1, 1, "[2]"), (2, 0, '{"b":2}')]


def model_decode(envelope_rows):
    out = []
    for env in envelope_rows:
        for pos, rec in enumerate(env.records or []):
            if rec is None or rec.kinesis is None:
                continue
            data = rec.kinesis.data
            if not data or not B64.match(data):
                continue
            try:
                text = base64.b64decode(data, validate=True).decode("utf-8")
            except (binascii.Error, UnicodeDecodeError):
                continue
            if _is_json(text):
                out.append((env.envelope_id, pos, rec.kinesis.sequenceNumber, text))
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_envelope_decode_matches_model(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    rows = read_table(spark, folder, "feed_envelopes").collect()
    got = sorted(tuple(r) for r in envelopes.envelope_decode(spark, folder).collect())
    assert got == model_decode(rows)


def test_take_first_zero_is_empty(spark, data_root):
    assert captures.take_first_events(spark, os.path.join(data_root, "sf0.01"), n=0).count() == 0


def test_publish_orders_within_key(spark, data_root):
    rows = captures.capture_publish(spark, os.path.join(data_root, "sf0.01")).collect()
    ordinals = sorted(r.ordinal for r in rows)
    assert ordinals == list(range(len(rows)))
    for r in rows:
        assert json.loads(r.value) is not None and r.key
