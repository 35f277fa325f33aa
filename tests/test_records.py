"""Deliveries of keyed records: counted, in order for each key, and made once."""

import glob
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from changelake.plans import captures
from changelake.sinks import fs, records

COLUMNS = ["capture_id", "event_no", "ordinal", "key", "value"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def captured(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return captures.keyed_records(captures.sse.capture_events(captures.captures(spark, folder)))


@pytest.fixture
def log():
    return tempfile.mkdtemp(prefix="records-", dir="/tmp") + "/log"


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def test_each_record_arrives_in_its_shard_in_order(spark, captured, log):
    sent = rows(captured)
    assert sent and records.publish(captured, log, "first", shards=3, block_records=40) == len(sent)
    assert rows(records.read_records(spark, log)) == sent
    homes, blocks = defaultdict(set), defaultdict(set)
    files = glob.glob(f"{log}/attempt=*/shard=*/block=*/*.parquet")
    assert len({os.path.dirname(f) for f in files}) == len(files)
    for file in files:
        shard, block = (int(part.split("=")[1]) for part in file.split("/")[-3:-1])
        found = pq.ParquetFile(file).read().to_pylist()
        ordinals = [r["ordinal"] for r in found]
        assert ordinals == sorted(ordinals) and {o // 40 for o in ordinals} == {block}
        for r in found:
            homes[r["key"]].add(shard)
            blocks[r["key"]].add(block)
    assert all(len(shards) == 1 for shards in homes.values())
    # The busiest key is spread over files.
    assert max(map(len, blocks.values())) > 1


def test_a_delivery_is_made_once(spark, captured, log, monkeypatch):
    def stops(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(fs, "write_text", stops)
        with pytest.raises(InterruptedError):
            records.publish(captured, log, "first")
    assert records.read_records(spark, log).count() == 0 and records.deliveries(spark, log) == {}
    sent = rows(captured)
    assert [records.publish(captured, log, "first") for _ in range(2)] == [len(sent)] * 2
    assert rows(records.read_records(spark, log)) == sent
    assert records.publish(captured.where("ordinal < 5"), log, "second") == 5
    assert records.publish(captured.limit(0), log, "empty") == 0
    assert records.deliveries(spark, log) == {"first": len(sent), "second": 5, "empty": 0}
    assert records.read_records(spark, log).count() == len(sent) + 5


def test_of_two_deliveries_at_once_one_counts(spark, captured, log, monkeypatch):
    real = fs.write_text

    def late(session, path, text):
        monkeypatch.setattr(fs, "write_text", real)
        records.publish(captured.where("ordinal < 3"), log, "same")
        real(session, path, text)

    monkeypatch.setattr(fs, "write_text", late)
    assert records.publish(captured, log, "same") == 3
    assert records.read_records(spark, log).count() == 3
