"""Text quality by co-training of two views.

One classifier sees only the text, its looks and its words, the other only what is
known about the page: source, language, size and layout. Each round, either one
labels the documents it is sure of, and the other learns from them too. In the
end both are calibrated on labels that neither has seen, and combined."""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved
from changelake.sources.tables import read_table

VIEWS = ("text", "page")
BUCKETS = 32
WORD_BUCKETS = 64
_NOT = {name: bytes(set(range(256)) - set(chars.encode())) for name, chars in {"upper": string.ascii_uppercase, "digit": string.digits, "sign": string.punctuation}.items()}


def text_traits(text: str) -> list[float]:
    """Shares of capitals, digits and signs, of distinct words, of words equal
    to the one before, and the mean word length; then how the distinct words,
    lower-cased, spread over hashed buckets."""
    data, words = text.encode("utf-8", "surrogatepass"), text.split()
    n = max(1, len(words))
    shares = [len(data.translate(None, drop)) / max(1, len(data)) for drop in _NOT.values()]
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    # Long texts repeat words by nature: compare with what their length allows.
    distinct = len(set(words)) / n**0.8
    content = np.fromiter(map(crc32, set(data.lower().split())), dtype=np.int64)
    spread = np.bincount(content % WORD_BUCKETS, minlength=WORD_BUCKETS) / max(1, len(content))
    return [*shares, min(distinct, 2.0), repeats, min(len(text) / n, 40.0) / 10, *spread.tolist()]


def _traits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].fillna("")
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"], "text": [text_traits(t) for t in texts], "chars": texts.str.len(), "lines": texts.str.count("\n") + 1})


def page_traits() -> Column:
    """Size and layout, and hashed indicators of source and language."""
    size, layout = F.log1p(F.col("chars").cast("double")) / 10, F.log1p(F.col("chars") / F.col("lines")) / 10
    slot = lambda name: F.pmod(F.xxhash64(F.lit(name), name), F.lit(BUCKETS))
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: ((slot("source") == i).cast("double") + (slot("lang") == i).cast("double")))
    return F.concat(F.array(size, layout), one_hot)


def _fit(rows: DataFrame, features: Column, label: str) -> LogisticRegressionModel:
    data = rows.select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    return LogisticRegression(maxIter=15, regParam=3e-3).fit(data)


def _margin(model: LogisticRegressionModel, features: Column) -> Column:
    """The log odds that a fitted model gives, as a plain expression."""
    weights = F.array(*(F.lit(float(w)) for w in model.coefficients))
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, b: a + b)


def _chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, rounds: int = 3, sure: float = 0.97) -> DataFrame:
    """Score every document (doc_id, text, lang, source) with the help of
    ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id, text_score, page_score and score, the chance of good quality
    by either view and by both. Two thirds of the labels train the views and the
    rest calibrates them. Both folds need labels of both classes; without them
    every score is 0.5. Null texts count as empty, null sources and languages as
    values of their own. Labels without an id are ignored, and of several labels
    of one document the smallest counts. Repeated rows are kept."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    traits = docs.select("doc_id", "text", "lang", "source").mapInPandas(_traits, "doc_id long, lang string, source string, text array<double>, chars long, lines long")
    table = saved(spark, traits.withColumn("page", page_traits()).select("doc_id", "text", "page").join(known, "doc_id", "left"), "traits")
    fold = F.when(F.col("quality").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    table = table.withColumn("fold", fold)
    classes = {(r["calibrates"], r["quality"]) for r in table.where("fold is not null").select((F.col("fold") == 0).alias("calibrates"), "quality").distinct().collect()}
    if len(classes) < 4:
        return table.select("doc_id", *(F.lit(0.5).alias(c) for c in ("text_score", "page_score", "score")))

    label = F.when(F.col("fold") > 0, F.col("quality"))
    rows = table.withColumns({f"{view}_label": label for view in VIEWS})
    for turn in range(rounds):
        models = {view: _fit(rows.where(f"{view}_label is not null"), F.col(view), f"{view}_label") for view in VIEWS}
        if turn < rounds - 1:
            told = {}
            for view, other in (VIEWS, VIEWS[::-1]):
                chance = _chance(_margin(models[other], F.col(other)))
                guess = F.when(chance >= sure, 1).when(chance <= 1 - sure, 0)
                told[f"{view}_label"] = F.coalesce(label, F.when(F.col("quality").isNull(), guess))
            rows = table.withColumns(told)
    margins = F.array(*(_margin(models[view], F.col(view)) for view in VIEWS))
    held = table.where("fold = 0")
    single = {view: _fit(held, F.array(_margin(models[view], F.col(view))), "quality") for view in VIEWS}
    both = _fit(held, margins, "quality")
    return table.select(
        "doc_id",
        *(_chance(_margin(single[view], F.array(_margin(models[view], F.col(view))))).alias(f"{view}_score") for view in VIEWS),
        _chance(_margin(both, margins)).alias("score"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; those that are likelier good than not are kept."""
    scores = score_quality(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.withColumn("kept", F.col("score") >= 0.5)
