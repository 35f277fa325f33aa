"""What each stage of the corpus pipeline keeps. All texts and labels are made up for
the tests."""

import random
import tempfile
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "h1", "band"]
ODD = [(None, None), (None, ""), (90, None), (90, None), (91, ""), (91, "é"), (92, "\n "), (93, "😀")]


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("bcdfghjk") + rng.choice("aeiou") + str(rng.randrange(500)) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    """Labels for documents 1000 and up, and one test item."""
    folder = tempfile.mkdtemp(prefix="stages-", dir="/tmp")
    spark.createDataFrame([(1000 + n, 1, n % 2) for n in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(40, "item"))), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def pairs(df):
    assert df.columns == COLUMNS
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go(spark, docs_of, tables):
    labelled = [(1000 + n, " ".join([*words(20, n), "zorgbad" if n % 2 else "fine"])) for n in range(80)]
    clean = [r for r in labelled if "zorgbad" not in r[1]] + ODD
    # One id, two texts: each is judged by itself.
    shared = [(7, "all is fine here"), (7, "you zorgbad zorgbad")]
    kept = pairs(pipeline.drop_toxic(spark, docs_of([*labelled, *ODD, *shared]), tables))
    assert kept == Counter([*clean, shared[0]])


def test_one_document_of_each_group_stays(spark, docs_of, tables):
    text = words(80, "copied")
    whole, edited, half = " ".join(text), " ".join([*text[:-1], "other"]), " ".join([*text[:40], *words(40, "new")])
    rows = [(5, whole), (3, whole.upper()), (4, edited), (3, whole.upper()), (None, whole), (6, half), *ODD]
    kept = pairs(pipeline.drop_near_duplicates(spark, docs_of(rows), tables))
    assert kept == Counter([(3, whole.upper())] * 2 + [(None, whole), (6, half)] + ODD)


def test_documents_with_test_passages_go(spark, docs_of, tables):
    item = words(40, "item")
    leak = " ".join([*words(30, "a"), *item, *words(30, "b")])
    edited = " ".join("changed" if n % 9 == 3 else w for n, w in enumerate(item))
    rows = [(1, leak), (2, edited), (3, " ".join(words(90, "c"))), (3, leak), (None, leak), (None, "short"), (4, " ".join(item[:6])), *ODD]
    kept = pairs(pipeline.drop_test_passages(spark, docs_of(rows), tables))
    assert kept == Counter([rows[2], rows[5], rows[6], *ODD])


def test_sources_are_mixed_by_copies(spark, docs_of, tables):
    rows = [(n, " ".join(words(1 + n % 30, n))) for n in range(600)] + [(601, "a b c"), (601, "d e"), *ODD]
    sources = ["abc"[min(n % 7, 2)] for n in range(len(rows))]
    taken = pairs(pipeline.mix(spark, docs_of(rows, sources), tables))
    assert taken.keys() <= set(rows) and set(taken.values()) <= {1, 2, 3, 4, 6}
    assert all(taken[r] <= 3 for r in rows[:600]) and taken[601, "a b c"] == taken[601, "d e"]
    size = Counter()
    for (doc_id, text), source in zip(rows[:600], sources):
        size[source] += len(text.split())
    mixed = Counter()
    for row, source in zip(rows[:600], sources):
        mixed[source] += taken[row] * len(row[1].split())
    # a weighs most and is small: it stops at three times its size. b gets twice what c gets.
    assert mixed["a"] == pytest.approx(3 * size["a"], rel=0.02)
    assert mixed["b"] == pytest.approx(2 * mixed["c"], rel=0.05)


def test_every_row_gets_a_place_in_a_shard(spark, docs_of, tables):
    rows = [(n, f"text {n // 2}") for n in range(400)] + ODD
    dealt = pipeline.shard(spark, docs_of(rows), tables)
    assert dealt.columns == [*COLUMNS, "shard", "slot"]
    found = dealt.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    assert len({(r.shard, r.slot) for r in found}) == len(rows) and {r.shard for r in found} == set(range(40))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_no_documents(spark, docs_of, tables, name, stage):
    assert stage(spark, docs_of([]), tables).count() == 0
