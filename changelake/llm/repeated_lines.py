"""Drop lines that many documents repeat, with an index of levelled runs.

The corpus is taken in batches, from the largest doc_id down. A run holds the
line hashes of one batch, sorted, with the number of documents that have each
line and the largest id among them. Once a line has been met in enough
documents it is settled: its last document is known and its count matters no
more. So each new batch is anti-joined with the settled lines and adds only the
rest as a run of its own. Runs of one level are merged into the next level when
there are too many of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import BLANKS, ascii_lower, saved
from changelake.sources.tables import read_table

KEY = ["h1", "h2"]


class LineRuns:
    """Sorted runs of line hashes in levels. A level of ``fanout`` runs is
    compacted into one run of the next."""

    def __init__(self, spark: SparkSession, least: int, fanout: int = 3):
        self.spark, self.least, self.fanout = spark, least, fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self) -> DataFrame | None:
        """Every line that the runs hold, once."""
        runs = [run for level in self.levels for run in level]
        return _merge(runs) if runs else None

    def settled(self) -> DataFrame | None:
        lines = self.merged()
        return None if lines is None else lines.where(F.col("docs") >= self.least)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (h1, h2, doc_id), whose ids are all smaller than
        those of earlier batches."""
        own = lines.distinct().groupBy(KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id"))
        known = self.settled()
        if known is not None:
            own = own.join(known.select(KEY), KEY, "left_anti")
        self._put(0, own)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(self.spark, run.sortWithinPartitions(KEY), f"run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, _merge(full))


def _merge(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy(KEY).agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))


def line_key(line: Column) -> Column:
    """A line without ASCII blanks at its ends and with A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove lines found in ``least_docs`` documents or more from all of them
    but the one with the largest doc_id.

    Lines count as equal by their key, and keys shorter than ``least_chars``
    always stay. Returns doc_id, n_lines (before), n_dropped and text, the lines
    that stay. A null or empty text is one empty line. Rows without an id keep
    all lines; rows that share an id count as one document, and each loses its own
    repeated lines. Other columns are ignored."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    keyed = docs.where("doc_id is not null").select("doc_id", "version", F.posexplode("lines").alias("at", "line")).withColumn("key", line_key(F.col("line")))
    lines = keyed.where(F.char_length("key") >= least_chars).select("doc_id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = saved(spark, lines, "lines")

    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs, upper = LineRuns(spark, least_docs), None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        batch = lines if cut is None else lines.where(F.col("doc_id") > cut)
        runs.add((batch if upper is None else batch.where(F.col("doc_id") <= upper)).select(*KEY, "doc_id"))
        upper = cut

    # Written first, the settled lines are dealt apart from the count of each line,
    # so that a very common line can be split.
    settled = saved(spark, runs.settled().select(*KEY, "last_id"), "settled")
    surplus = lines.join(settled, KEY).where("doc_id != last_id").groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped"))
    marked = docs.join(surplus.hint("merge"), ["doc_id", "version"], "left")
    none = F.expr("cast(array() as array<int>)")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", none))
    return marked.withColumn("stay", stay).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"),
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without its repeated lines, as counts and digests."""
    kept = drop_repeated_lines(spark, read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
