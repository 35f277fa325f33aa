"""Similarity digests from improbable features.

A feature is a window of bytes. Windows with little repetition, so of high
entropy, are rare in running text; the rarest of each neighbourhood are
selected. They go into a chain of Bloom filters, each for a fixed number of
features, in the order of the text. Two digests are alike as far as the bits
that their filters share exceed what chance would give."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.sources.tables import read_table

WINDOW = 16
BITS, FEATURES, HASHES = 2048, 160, 4
_GAIN = np.array([round(1000 * ((c + 1) * np.log2(c + 1) - (c * np.log2(c) if c else 0))) for c in range(WINDOW)], dtype=np.int64)
_MOST = int(_GAIN.sum())
_FACTOR = 0x9E3779B97F4A7C15
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _window_keys(data: np.ndarray) -> np.ndarray:
    """For every window, its entropy rank above a hash of its bytes."""
    n = len(data) - WINDOW + 1
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    # Repetition of a window: the sum of c * log2(c) over its byte counts c. It
    # changes by the byte that leaves and the byte that comes in.
    counts = np.bincount(data[:WINDOW])
    first = sum(int(_GAIN[:c].sum()) for c in counts)
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[: n - 1]]
    repetition = first + np.concatenate([[0], np.cumsum(change)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + _U(1)) * _powers(_FACTOR, len(data)))])
    hashes = (sums[WINDOW:] - sums[:-WINDOW]) * _powers(pow(_FACTOR, -1, 1 << 64), n)
    hashes = (hashes ^ (hashes >> _U(31))) * _U(0xD6E8FEB86659FD93)
    return ((_MOST - repetition).astype(np.uint64) << _U(44)) | ((hashes ^ (hashes >> _U(32))) >> _U(20))


def select_features(texts: list[bytes]) -> list[np.ndarray]:
    """The selected features of each text. A text shorter than a window is one
    feature, and an empty one has none."""
    padded = [t if len(t) >= WINDOW else t + bytes(WINDOW - len(t)) if t else b"" for t in texts]
    ends = np.cumsum([len(t) for t in padded], dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return [np.empty(0, np.uint64) for _ in texts]
    keys = _window_keys(np.frombuffer(b"".join(padded), dtype=np.uint8))
    # Windows across two texts don't count. They also keep the texts apart: a
    # neighbourhood reaches less than a window to either side.
    for step in range(1, WINDOW):
        across = ends[:-1] - step
        keys[across[(across >= 0) & (across < len(keys))]] = 0
    reach = WINDOW - 1
    top = np.concatenate([np.zeros(reach, np.uint64), keys, np.zeros(reach, np.uint64)])
    for step in (1, 2, 4, 8, 15):
        top = np.maximum(top[:-step], top[step:])
    at = np.flatnonzero((keys == top[: len(keys)]) & (keys > 0))
    return np.split(keys[at], np.searchsorted(at, ends[:-1]))


def bloom_chain(features: np.ndarray) -> np.ndarray:
    """The filters, one row of bytes each, for runs of distinct features."""
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    chain = np.zeros((-(-len(features) // FEATURES), BITS), dtype=bool)
    row = np.arange(len(features)) // FEATURES
    mixed = (features ^ (features >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    for i in range(HASHES):
        chain[row, ((mixed >> _U(11 * i + 20)) & _U(BITS - 1)).astype(np.int64)] = True
    return np.packbits(chain, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1. Each filter of the shorter chain counts with its best match
    in the other, by the bits it holds. Two empty digests are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b) or (len(a) == len(b) and a.tobytes() > b.tobytes()):
        a, b = b, a
    bits_a, bits_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for row, bits in zip(a, bits_a):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = bits * bits_b / BITS
        most = np.minimum(bits, bits_b)
        total += bits * float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return float(min(1.0, total / bits_a.sum()))


def written(chain: np.ndarray) -> str:
    """A digest as text: the number of filters, then their bytes."""
    return f"{len(chain)}:{base64.b64encode(chain.tobytes()).decode()}"


def digests(texts: list[str]) -> list[np.ndarray]:
    out, batch, size = [], [], 0
    for text in texts:
        batch.append(text.encode("utf-8", "surrogatepass"))
        size += len(batch[-1])
        if size > 1 << 18:
            out += map(bloom_chain, select_features(batch))
            batch, size = [], 0
    return out + [bloom_chain(f) for f in select_features(batch)]


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ranges of ascending doc_id.

    Returns range, extra, doc_id and text, sorted within partitions. The last
    row of a range, marked as extra, is the document that follows it: the first
    of the next range, and after the last range the first of all. So each task
    sees every document beside its successor."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100_000)).first()[0] or []
    bounds = F.array(*(F.lit(c) for c in sorted(set(cuts)))) if cuts else F.expr("cast(array() as array<long>)")
    placed = docs.withColumn("range", F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("doc_id"))), F.lit(0)))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")
    first = placed.groupBy("range").agg(F.min(order).alias("first")).orderBy("range").collect()  # one row per range
    if not first:
        return placed.select("range", F.lit(False).alias("extra"), "doc_id", "text")
    ids = F.array(*(F.lit(r["first"]["doc_id"]).cast("long") for r in first))
    before = F.array(*(F.lit(r["range"]) for r in [first[-1], *first[:-1]]))
    at = F.array_position(F.transform(ids, lambda i: F.coalesce(i, F.lit(-(1 << 63)))), F.coalesce("doc_id", F.lit(-(1 << 63)))).cast("int")
    places = F.array(F.struct("range", F.lit(False).alias("extra")), F.when(at > 0, F.struct(F.get(before, at - 1).alias("range"), F.lit(True).alias("extra"))))
    spread = placed.select("doc_id", "text", F.explode(F.filter(places, lambda p: p.isNotNull())).alias("place"))
    return spread.select("place.*", "doc_id", "text").repartition("range").sortWithinPartitions("range", "extra", "doc_id", F.xxhash64("text"))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        rows = list(zip(batch["range"], batch["extra"], batch["doc_id"], batch["text"].fillna("")))
        chains = digests([r[3] for r in rows])
        if last:
            rows, chains = [last[0], *rows], [last[1], *chains]
        last = (rows[-1], chains[-1])
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        changed = [edited(rows[i][3], rows[i + 1][3]) for i in pairs]
        changed_chains = digests(changed)
        yield pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(rows[i][2]) else int(rows[i][2]) for i in pairs], dtype="Int64"),
                "n_chars": [len(rows[i][3]) for i in pairs],
                "edited": changed,
                "fingerprint": [written(chains[i]) for i in pairs],
                "edited_fingerprint": [written(c) for c in changed_chains],
                "near_edited": [likeness(chains[i], c) for i, c in zip(pairs, changed_chains)],
                "near_next": [likeness(chains[i], chains[i + 1]) for i in pairs],
            }
        )


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Digest every document (doc_id, text), and an edited copy whose second
    half comes from the next document by doc_id.

    Returns doc_id, n_chars, edited (the copy), both digests, and the likeness
    of the document to its copy and to the next document. Null texts are empty;
    a null doc_id comes before all others; repeated rows are kept; other columns
    are ignored."""
    return with_next(docs.select("doc_id", "text")).mapInPandas(
        _compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the corpus, and how they tell an edited copy from another text."""
    found = compare_neighbours(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
