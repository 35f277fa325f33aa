import base64
import gzip
import hashlib
import io
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from changelake.llm import warc
from changelake.llm.mixing import mix_sources, source_targets
from changelake.llm.sharding import shard_documents


def test_archive_round_trip(spark):
    pages = [(1, "http://a.example/\n1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example", None), (4, "c", ""), (5, "d", "é" * 70_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, sha1 string")
    folder = tempfile.mkdtemp(prefix="archive-", dir="/tmp") + "/warc"
    warc.write_archive(spark, table.repartition(3), folder)
    found = {r.record_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == 5
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = found[f"urn:page:{page_id}"]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.refers_to == {2: "urn:page:1", 4: "urn:page:3"}.get(page_id)
        assert row.payload is None if row.refers_to else bytes(row.payload) == data


def test_every_cut_of_an_archive_finds_each_record_once():
    row = lambda n: {"record_id": f"urn:page:{n}", "target_uri": "u", "refers_to": None, "payload": bytes([n]) * n * 40}
    members = [warc.encode_record(row(n), "2026-01-01T00:00:00Z") for n in range(6)]
    # Corrupted on purpose: a false start of a member, and a member of another kind.
    data = b"".join(members[:3]) + warc.MAGIC + b"junk" + gzip.compress(b"no record") + b"".join(members[3:])
    for step in (7, 100, 333, len(data)):
        found = [warc.decode_record(r)["record_id"] for a in range(0, len(data), step) for r in warc.records_in(pa.PythonFile(io.BytesIO(data), "r"), a, min(a + step, len(data)))]
        assert found == [f"urn:page:{n}" for n in range(6)]


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # a stops at 30; the other 270 are shared 2 : 1 : 5.
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 30.0, "b": 67.5, "c": 33.75, None: 168.75}


def test_mix_comes_near_its_targets(spark, docs_of):
    rows = [(i, " ".join(["w"] * (i % 37))) for i in range(3000)] + [(5000, None), (5000, None), (None, "a b")]
    sources = [["a", "b", "c", None][i % 4] if i % 3 else "a" for i in range(len(rows))]
    first = mix_sources(spark, docs_of(rows, sources)).collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(spark, docs_of(rows, sources)).collect()))
    assert len(first) == len(rows) and all(0 <= r.copies <= 3 for r in first)
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 37
    assert mix_sources(spark, docs_of([])).count() == 0


def test_shards_are_even_and_keep_links(spark, docs_of):
    rows = [(i, f"text {i}") for i in range(700)] + [(1000 + i, f"copy {i // 5}") for i in range(300)] + [(2000 + i, "hot") for i in range(400)] + [(None, None), (None, None)]
    found = shard_documents(spark, docs_of(rows).withColumn("slot", F.lit("old")), F.col("text"), shards=7).collect()
    assert len(found) == len(rows)
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in found:
        if r.text and r.text.startswith("copy"):
            homes.setdefault(r.text, set()).add(r.shard)
    assert sum(len(v) > 1 for v in homes.values()) <= 6
    assert shard_documents(spark, docs_of([]), F.col("text"), shards=7).count() == 0


def test_a_group_of_a_third_fills_few_shards(spark, docs_of):
    rows = [(i, "the hot text") for i in range(4000)] + [(i, f"text {i}") for i in range(4000, 10_000)] + [(i, f"copy {i // 8}") for i in range(10_000, 12_000)]
    found = shard_documents(spark, docs_of(rows), F.col("text"), shards=40).select("text", "shard").collect()
    counts = [sum(r.shard == k for r in found) for k in range(40)]
    assert max(counts) - min(counts) <= 1
    # 14 shards would be enough if nothing else were in them.
    hot = sorted((sum(r.shard == k and r.text == "the hot text" for r in found) for k in range(40)), reverse=True)
    assert sum(hot[:16]) >= 0.97 * 4000 and hot[20:] == [0] * 20, hot


def test_pipeline_on_odd_tables(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert out.count() > 0
