"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. One hash function deals the set
into bins; the smallest value of each bin is the signature, and an empty bin
borrows from a bin that a fixed random order names (optimal densification).
Documents that agree in a whole band of bins share a bucket. A bucket proposes
each member to a few hubs instead of proposing all pairs, and every proposed
link is confirmed on the full shingle sets. Where that leaves a bucket in
several groups, an exact join on rare shingles looks for links between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved
from changelake.llm.components import connected_components
from changelake.sources.tables import read_table

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
SLOT_BITS = 18
_STARTS = np.array([(i << 64) // BINS for i in range(BINS)], dtype=np.uint64)
_rng = np.random.default_rng(20)
# For each bin, the order in which it asks the others for a value.
_DONORS = np.array([_rng.permutation(BINS) for _ in range(BINS)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; a shorter
    text is one run."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        runs *= _ODD
        runs += hashes[i : i + n]
    runs = _mix(runs)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each bin of a non-empty sorted set, where an empty
    bin takes the value of the first filled one in its own order."""
    first = np.searchsorted(shingles, _STARTS)
    filled = np.append(first[1:], len(shingles)) > first
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _DONORS[empty]
        first[empty] = first[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return shingles[first]


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band for each row of signatures."""
    values = signatures.reshape(-1, BANDS, ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for i in range(ROWS):
        out = out * _ODD + values[:, :, i]
    return _mix(out).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, keys, signed = [], [], []
            for text in batch["text"]:
                words = words_of(text)
                shingles = shingle_set(words, width)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                if words:
                    signed.append(signature(shingles))
            bands = iter(band_hashes(np.array(signed, dtype=np.uint64)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "words_key": keys, "bands": [next(bands) if n else None for n in sizes]})

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None
        for batch in batches:
            found = []
            for a, b, text, hub_text in zip(batch["a"], batch["b"], batch["text"], batch["hub_text"]):
                if b != hub:
                    hub, hub_set = b, shingle_set(words_of(hub_text), width)
                own = shingle_set(words_of(text), width)
                if 100 * min(len(own), len(hub_set)) < percent * max(len(own), len(hub_set)):
                    found.append(False)
                    continue
                common = len(np.intersect1d(own, hub_set, assume_unique=True))
                found.append(100 * common >= percent * (len(own) + len(hub_set) - common))
            yield batch.loc[found, ["a", "b"]]

    return run


def _candidates(spark: SparkSession, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of a member and a hub of one of its buckets, and the buckets'
    members.

    Every bucket has two hubs: its smallest id, and the member that shares
    buckets with the most others (the text that the rest were copied from).
    Members are also paired with the next smaller one that agrees with them in
    the neighbouring band. So pairs grow with the members, not their square."""
    rows = texts.select("doc_id", F.posexplode("bands").alias("band", "bucket"), F.expr("bands[(band + 1) % size(bands)]").alias("beside"))
    shared = rows.groupBy("band", "bucket").agg(F.count("*").alias("members"), F.min("doc_id").alias("least")).where("members > 1")
    rows = saved(spark, rows.join(shared, ["band", "bucket"]), "buckets")
    central = rows.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hubs = rows.join(central, "doc_id").groupBy("band", "bucket").agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("hub"))
    beside = rows.groupBy("band", "bucket", "beside").agg(F.min("doc_id").alias("near"))
    pairs = (
        rows.select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
        .union(rows.join(hubs, ["band", "bucket"]).select("doc_id", "hub"))
        .union(rows.join(beside, ["band", "bucket", "beside"]).select("doc_id", "near"))
    )
    return _ordered(pairs.where("a != b")), rows


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _count_slots(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                uses += np.bincount(_slots(shingle_set(words_of(text), width)), minlength=len(uses))
        at = np.flatnonzero(uses)
        yield pd.DataFrame({"slot": at, "uses": uses[at]})

    return run


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _rare_shingles(width: int, percent: int, uses: np.ndarray):
    """The shingles of each text, rarest first, up to the last place where the
    first one in common with a similar text can stand: ``short`` marks the
    places that are enough if the other text has as many shingles or more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, group, text in zip(batch["doc_id"], batch["group"], batch["text"]):
                shingles = shingle_set(words_of(text), width)
                n = len(shingles)
                place = np.arange(n + 1 + -percent * n // 100)
                rare = shingles[np.argsort(uses[_slots(shingles)], kind="stable")[: len(place)]]
                short = place <= n + -2 * percent * n // (100 + percent)
                parts.append(pd.DataFrame({"shingle": rare.view(np.int64), "doc_id": doc_id, "group": group, "n": n, "place": place, "short": short}))
            if parts:
                yield pd.concat(parts)

    return run


def _between_groups(spark: SparkSession, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts (doc_id, group, text) of different groups, among them
    all that have ``percent`` per cent in common.

    Similar texts share a shingle near the front of any common order. The order
    by number of uses, counted in slots of the hash range, keeps the pairs few.
    For each shingle, the texts outside its largest group are held against all."""
    slots = texts.select("text").mapInPandas(_count_slots(width), "slot long, uses long").groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    uses[slots["slot"].to_numpy()] = slots["uses"].to_numpy()
    rows = texts.select("doc_id", "group", "text").mapInPandas(_rare_shingles(width, percent, uses), "shingle long, doc_id long, group long, n long, place long, short boolean")
    rows = saved(spark, rows, "rare-shingles")
    sizes = rows.groupBy("shingle", "group").agg(F.count("*").alias("size"), F.max("short").alias("short"))
    crowds = sizes.groupBy("shingle").agg(F.max_by("group", F.struct("size", "group")).alias("main"), (F.sum("size") - F.max("size")).alias("others"), F.max("short").alias("short"))
    # What a family of texts has in common is short for none of them.
    crowds = crowds.where("others > 0 and short").drop("short")
    # A crowded shingle's comparisons are dealt over several tasks.
    rows = saved(spark, rows.join(crowds.withColumn("parts", (F.col("others") / 50).cast("int") + 1), "shingle"), "shared-shingles")
    # Of two similar texts, the one with fewer shingles holds the shared one short.
    fits = f"""x.group != y.group and x.n <= y.n and {percent} * y.n <= 100 * x.n
        and {100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)"""
    outside, short = F.col("group") != F.col("main"), F.col("short")
    part, parts = F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def met(one: DataFrame, other: DataFrame) -> DataFrame:
        pairs = one.alias("x").join(other.alias("y"), F.expr(f"x.shingle = y.shingle and x.part = y.part and {fits}"))
        return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))

    few = met(rows.where(short & outside).withColumn("part", part), rows.withColumn("part", parts))
    main = met(rows.where(short & ~outside).withColumn("part", parts), rows.where(outside).withColumn("part", part))
    return _ordered(few.union(main))


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose texts (doc_id, text) are similar enough."""
    both = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("hub_text")), "b")
    return both.select("a", "b", "text", "hub_text").mapInPandas(_confirm(width, percent), "a long, b long")


def _join_groups(spark: SparkSession, groups: DataFrame, buckets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Join the groups (node, component) that share a bucket and have a link
    that no hub showed."""
    members = buckets.where("members > 2").join(groups, F.col("doc_id") == F.col("node"), "left").select("band", "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    members = saved(spark, members, "grouped-buckets")
    split = members.groupBy("band", "bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    apart = saved(spark, members.join(split, ["band", "bucket"]).select("doc_id", "group").distinct().join(texts, "doc_id"), "split-texts")
    if apart.isEmpty():
        return groups
    pairs = saved(spark, _between_groups(spark, apart, width, percent), "group-pairs")
    links = saved(spark, _linked(pairs, texts, width, percent), "group-links")
    if links.isEmpty():
        return groups
    return connected_components(spark, groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) whose sets of ``width``-word shingles
    have at least ``percent`` per cent of their union in common.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. Words are runs between ASCII blanks with A-Z lower-cased; a text
    with fewer than ``width`` words is one shingle. A null or blank text has no
    shingles and is a group of its own. Rows with a null doc_id are kept, with
    a null component_id. Repeated rows give repeated results. Other columns
    are ignored. Equal texts are compared once, through their smallest id."""
    docs = docs.select("doc_id", "text")
    signed = docs.mapInPandas(_signatures(width), "doc_id long, n_shingles long, words_key binary, bands array<long>")
    signed = saved(spark, signed, "signatures")
    first = signed.where("words_key is not null and doc_id is not null").groupBy("words_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    first = saved(spark, first, "distinct-texts")
    pairs, buckets = _candidates(spark, first.select(F.col("first_id").alias("doc_id"), "bands"))
    pairs = saved(spark, pairs, "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(spark, docs.join(involved.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    groups = connected_components(spark, _linked(pairs, texts, width, percent))
    groups = _join_groups(spark, groups, buckets, texts, width, percent)
    merged = first.select("words_key", "first_id").join(groups, F.col("first_id") == F.col("node"), "left").select("words_key", F.coalesce("component", "first_id").alias("group_id"))
    return signed.select("doc_id", "n_shingles", "words_key").join(merged, "words_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, 85 per cent in
    common. One document of each group is marked as kept."""
    groups = near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
