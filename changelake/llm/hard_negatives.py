"""Mine hard negatives: vectors of other labels that score nearly as high with an
anchor as its nearest neighbours of the same label.

Vectors are dealt into buckets of similar length. A bucket keeps a sorted list of
each coordinate of its unit vectors. A score that counts bounds the angle to the
anchor, and so the values that the anchor's largest coordinates can have in a
match: only vectors inside all these ranges are scored, exactly."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.common import saved

FOCUS = 3
SLACK = 1e-9
FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


class Bucket:
    """Vectors of similar length with sorted coordinate lists."""

    def __init__(self, rows: pd.DataFrame, scale: int, size: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = whole_numbers(rows["embedding"], scale, size)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max(initial=0.0)
        self.units = self.vectors / np.maximum(lengths, 1.0)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows by their value of coordinate ``at``, and these values."""
        if at not in self.lists:
            order = np.argsort(self.units[:, at], kind="stable")
            self.lists[at] = order, self.units[order, at]
        return self.lists[at]

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows that can score ``least`` or more with ``anchor``."""
        length = np.linalg.norm(anchor)
        if least <= 0:
            return np.arange(len(self.ids))
        if least > length * self.longest * (1 + SLACK):
            return np.arange(0)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        # A match lies within this angle of the anchor, so its angle to each axis
        # differs from the anchor's by no more.
        reach = np.arccos(min(1.0, least / (length * self.longest)))
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(angle + reach, np.pi)) - SLACK
        high = np.cos(np.maximum(angle - reach, 0)) + SLACK
        spans = [np.searchsorted(self.sorted_list(at)[1], (a, b)) for at, a, b in zip(focus, low, high)]
        short = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.sorted_list(focus[short])[0][slice(*spans[short])]
        for i, at in enumerate(focus):
            if i != short:
                values = self.units[rows, at]
                rows = rows[(values >= low[i]) & (values <= high[i])]
        return rows

    def probe(self, anchor: np.ndarray, label: int, own_id: int, wanted: int) -> float:
        """A score that ``wanted`` rows of the anchor's label reach: that of rows
        which are strong where the anchor is."""
        at = int(np.argmax(np.abs(anchor)))
        order = self.sorted_list(at)[0]
        rows = order[-50 * wanted :] if anchor[at] > 0 else order[: 50 * wanted]
        rows = rows[(self.labels[rows] == label) & (self.ids[rows] != own_id)]
        return np.sort(self.vectors[rows] @ anchor)[-wanted] if len(rows) >= wanted else -np.inf


def whole_numbers(vectors: pd.Series, scale: int, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` whole numbers; shorter ones end in zeros."""
    if (vectors.map(len) < size).any():
        vectors = vectors.map(lambda v: np.pad(v, (0, size - len(v))))
    return np.floor(scale * np.stack(vectors.to_numpy()).astype(np.float64))


def _search(group: pd.DataFrame, find, scale: int) -> pd.DataFrame:
    anchors, rows = group[group["anchor"]], group[~group["anchor"]]
    found = [np.empty((0, 5), dtype=np.int64)]
    if len(anchors) and len(rows):
        size = group["embedding"].map(len).max()
        bucket = Bucket(rows, scale, size)
        for vector, anchor in zip(whole_numbers(anchors["embedding"], scale, size), anchors.itertuples()):
            found += find(bucket, vector, anchor)
    return pd.DataFrame(np.concatenate(found), columns=[c.split()[0] for c in FOUND.split(", ")])


def _table(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*columns), axis=1)


def _positives(bucket: Bucket, vector: np.ndarray, anchor, top: int) -> list[np.ndarray]:
    rows = bucket.candidates(vector, bucket.probe(vector, anchor.label, anchor.vec_id, top))
    rows = rows[(bucket.labels[rows] == anchor.label) & (bucket.ids[rows] != anchor.vec_id)]
    scores = (bucket.vectors[rows] @ vector).astype(np.int64)
    best = np.lexsort((bucket.ids[rows], -scores))[:top]
    return [_table(anchor.vec_id, bucket.ids[rows[best]], scores[best], 0, 0)]


def _negatives(bucket: Bucket, vector: np.ndarray, anchor, top: int, low: int, high: int) -> list[np.ndarray]:
    rows = bucket.candidates(vector, low * min(p["positive_score"] for p in anchor.positives) / 100)
    rows = rows[bucket.labels[rows] != anchor.label]
    scores = (bucket.vectors[rows] @ vector).astype(np.int64)
    order = np.lexsort((bucket.ids[rows], -scores))
    ids, scores, found = bucket.ids[rows[order]], scores[order], []
    for positive in anchor.positives:
        score = positive["positive_score"]
        best = np.flatnonzero((low * score <= 100 * scores) & (100 * scores <= high * score))[:top]
        found.append(_table(anchor.vec_id, positive["positive_id"], score, ids[best], scores[best]))
    return found


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
    scale: int = 256, bucket_rows: int = 8192, block_rows: int = 4096,
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, label, embedding) where ``anchor`` holds,
    find its ``positives`` nearest rows of the same label, and for each of these the
    ``negatives`` nearest of other labels that score from ``low`` to ``high`` per cent
    of it.

    A score is the inner product of the vectors with each component times ``scale``
    rounded down; it is exact below 2**46. Ties go to the smaller vec_id. Returns
    anchor_id, positive_id, rank (from 1), negative_id and both scores. Rows with a
    null vec_id, label or embedding, or a component that is null or not finite, take
    no part. Of rows that share a vec_id, that of the smallest label and vector
    counts. Shorter vectors count as ending in zeros. Other columns are ignored; an
    empty table gives an empty result."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.floor(x.cast("double") * scale) * F.floor(x.cast("double") * scale)))
    rows = rows.withColumn("length", length).repartitionByRange(vectors.count() // bucket_rows + 1, "length", "vec_id")
    rows = saved(spark, rows.withColumn("bucket", F.spark_partition_id()), "buckets")
    longest = F.broadcast(rows.groupBy("bucket").agg(F.max("length").alias("longest")))  # one row per bucket
    chosen = rows.where("anchor").drop("bucket")
    blocks = chosen.count() // block_rows + 1
    members = rows.select("vec_id", "label", "embedding", "bucket", F.lit(False).alias("anchor"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(anchors: DataFrame, least: Column, find) -> DataFrame:
        """Hold each block of anchors against the buckets whose vectors are long
        enough for a score of ``least``."""
        placed = anchors.join(longest, least <= F.col("length") * F.col("longest") * (1 + SLACK)).drop("length", "longest")
        placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return members.unionByName(placed, allowMissingColumns=True).groupBy("bucket", "block").applyInPandas(lambda group: _search(group, find, scale), FOUND)

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(chosen, F.lit(0.0), partial(_positives, top=positives)).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = saved(spark, chosen.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = search(asked, F.array_min("positives.positive_score") * low / 100, partial(_negatives, top=negatives, low=low, high=high)).withColumn("rank", F.row_number().over(hardest))
    return found.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
