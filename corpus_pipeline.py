"""Prepare a training corpus: drop toxic documents, near duplicates and test
passages, mix the sources to their target weights and deal the result into
shards.

Every stage takes rows with nulls in any column, repeated rows and empty tables, and
passes other columns on. An empty table gives an empty one. Rows that share a doc_id
count as one document unless a stage says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved
from changelake.llm.decontamination import leaked_passages
from changelake.llm.mixing import mix_sources
from changelake.llm.near_duplicates import near_duplicate_groups
from changelake.llm.sharding import shard_documents
from changelake.llm.toxicity import learn_lexicon, toxicity_of
from changelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below 0.7 for toxicity. Each row is judged by
    its own text, and a null text is harmless."""
    lexicon = learn_lexicon(spark, docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), lexicon) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each near-duplicate group.

    All rows with that id stay. So do rows without an id, and without words."""
    groups = near_duplicate_groups(spark, docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark. Rows that share an
    id, or have none, are judged by their own text."""
    leaks = leaked_passages(spark, docs, read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leaked_id"), "text_hash").distinct()
    leaked = (F.xxhash64("text") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("leaked_id"))
    return docs.join(leaks, leaked, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for: up to three rows.

    Rows that share an id, or have none, are all taken as often as the one of them
    that the mix takes most."""
    copies = mix_sources(spark, docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    taken = docs.join(copies.hint("merge"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the rows into 40 shards; equal texts stay together. Every row is dealt
    once, whatever its id or text."""
    return shard_documents(spark, docs, F.xxhash64("text"), shards=40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``tables_dir``, one after the other."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), name)
    return docs
