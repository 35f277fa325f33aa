"""Pseudonyms for network addresses. All addresses and names are made up for the
tests; the addresses are from documentation ranges."""

import ipaddress
import itertools
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelake.operators import masking
from changelake.plans import privacy
from changelake.schemas import EVENTS, EVENTS_COLUMNS
from changelake.sinks import lake as tables
from changelake.sources.tables import read_table

KEY = b"made up for the tests, 32 bytes."


@pytest.fixture
def key_file(spark):
    path = tempfile.mkdtemp(prefix="settings-", dir="/tmp") + "/own/masking.key"
    spark.conf.set(masking.KEY_FILE_SETTING, path)
    yield path
    spark.conf.unset(masking.KEY_FILE_SETTING)


def address(text):
    try:
        return text is not None and "%" not in text and bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def test_addresses_in_every_written_form(spark):
    groups = ["2001", "DB8", "0", "00aF"]
    texts = {":".join((groups * 3)[:n]) for n in range(1, 10)}
    texts |= {":".join((groups * 3)[:a]) + "::" + ":".join((groups * 3)[:b]) for a, b in itertools.product(range(9), repeat=2)}
    texts |= {t + end for t in texts for end in (":192.0.2.1", "192.0.2.1", ":", "\n", " ", "/64", "%eth0", ":12345", ":g")}
    texts |= {"192.0.2.1", "192.0.2.256", "192.0.2.01", "192.0.2", "192.0.2.1.1", " 192.0.2.1", "192.0.2.1\n", "١٩٢.0.2.1", "::ffff:192.0.2.300", "", "Ada", "face", ":::", "1::2::3"}
    found = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", masking.is_address(F.col("t")).alias("a")).collect()
    assert {r.t: r.a for r in found} == {t: address(t) for t in [*texts, None]}
    assert sum(r.a for r in found) >= 60


def test_the_key_lasts_and_stays_private(spark, key_file):
    key = masking.masking_key(spark)
    assert len(key) == 32 and masking.masking_key(spark) == key
    assert os.stat(key_file).st_mode & 0o077 == 0 and os.listdir(os.path.dirname(key_file)) == ["masking.key"]
    plan = masking.mask_users(spark.createDataFrame([("192.0.2.1",)], "user string"), KEY)
    assert KEY.decode() not in plan._jdf.queryExecution().toString()


def test_masked_events_keep_their_counts(spark, data_root, key_file):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        before = read_table(spark, folder, "landed_events").select(*EVENTS_COLUMNS).collect()
        result = privacy.address_masking(spark, folder)
        after = result.collect()
        assert result.columns == [*EVENTS_COLUMNS, "masked"]
        names = {r.user: r.user for r in before if not address(r.user)}
        key = masking.masking_key(spark)
        expected = masking.mask_users(spark.createDataFrame([(u,) for u in {r.user for r in before} - names.keys()], "user string").withColumn("old", F.col("user")), key)
        names |= {r.old: r.user for r in expected.collect()}
        assert len(set(names.values())) == len(names) and not any(address(v) for v in names.values())
        assert any(address(u) for u in names)
        at = EVENTS_COLUMNS.index("user")
        assert Counter(map(tuple, after)) == Counter((*r[:at], names[r.user], *r[at + 1 :], address(r.user)) for r in before)
        again = masking.mask_users(result, key)
        assert again.where("masked").count() == 0


def test_a_lake_is_masked_in_place(spark, data_root, monkeypatch):
    events = read_table(spark, os.path.join(data_root, "odd"), "landed_events").where("dt < '2026-02-20'")
    table = tempfile.mkdtemp(prefix="lake-", dir="/tmp") + "/events"
    stored = lambda: tables.stored_rows(spark, table, EVENTS)
    tables.replace_by_key(events, table, EVENTS, ["dt", "hour", "batch_id"])
    with tables.pinned(spark, table, EVENTS):
        left = privacy.mask_lake_users(spark, table, KEY)
        assert left and stored().where(masking.is_address(F.col("user"))).count() > 0
    tables.vacuum(spark, table)
    assert stored().where(masking.is_address(F.col("user"))).count() == 0
    assert stored().count() == events.count()
    assert stored().select("user").distinct().count() == events.select("user").distinct().count()
    files = {f for _, _, names in os.walk(table) for f in names}
    assert privacy.mask_lake_users(spark, table, KEY) == []
    assert {f for _, _, names in os.walk(table) for f in names} == files
