"""Mix sources to target sizes by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of
times. The whole part is certain; the fractions are settled in pairs. Two
documents pass mass to each other, in a random direction, until one of them is
settled at zero or one, and the other goes on to the next pair. The total size
taken from a source hardly moves, while each document keeps its chance.

Pairs are settled inside small groups first. What each group leaves over, one
document, meets the leftovers of other groups on the next level of a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.common import saved
from changelake.sources.tables import read_table

GROUP = 64


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII blanks."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """Share the total of ``source_size`` over the sources by weight.

    Sources take the weights in turn, by code point, a null source last. A
    target stops at ``most`` times the source's size; what it can't take goes
    to the others by weight. One row per source comes in, so the windows over
    all of them stay small. Adds the column target."""
    everything = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(everything) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    # Sources fill up in the order of size to weight. The level is what a unit
    # of weight gets once the sources before have stopped at their limits.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= most * F.col("source_size"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("target", target.cast("double")).select("source", "source_size", "target")


# One duel. a and b hold an id, a size and a chance; gain is the mass that a
# can take from b, and loss the mass that b can take from a.
_DUEL = """
aggregate(slice(docs, 2, size(docs)), named_struct('open', docs[0], 'settled', slice(docs, 1, 0)), (acc, b) ->
  transform(array(named_struct('a', acc.open, 'b', b,
      'gain', least((1 - acc.open.chance) * acc.open.size, b.chance * b.size),
      'loss', least(acc.open.chance * acc.open.size, (1 - b.chance) * b.size),
      'draw', shiftrightunsigned(xxhash64(acc.open.draw, b.draw), 11) / 9007199254740992D)),
    d -> if(d.draw * (d.gain + d.loss) < d.loss OR d.gain + d.loss <= 0,
      if((1 - d.a.chance) * d.a.size <= d.b.chance * d.b.size,
        named_struct('open', {b_less}, 'settled', concat(acc.settled, array({a_one}))),
        named_struct('open', {a_more}, 'settled', concat(acc.settled, array({b_zero})))),
      if(d.a.chance * d.a.size <= (1 - d.b.chance) * d.b.size,
        named_struct('open', {b_more}, 'settled', concat(acc.settled, array({a_zero}))),
        named_struct('open', {a_less}, 'settled', concat(acc.settled, array({b_one}))))))[0])
"""


def _with(doc: str, chance: str) -> str:
    return f"named_struct('draw', d.{doc}.draw, 'size', d.{doc}.size, 'chance', cast({chance} as double), 'row', d.{doc}.row)"


_SETTLE = _DUEL.format(
    a_one=_with("a", "1"), a_zero=_with("a", "0"), b_one=_with("b", "1"), b_zero=_with("b", "0"),
    a_more=_with("a", "least(1, d.a.chance + d.gain / d.a.size)"), a_less=_with("a", "greatest(0, d.a.chance - d.loss / d.a.size)"),
    b_more=_with("b", "least(1, d.b.chance + d.loss / d.b.size)"), b_less=_with("b", "greatest(0, d.b.chance - d.gain / d.b.size)"),
)


def settle(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """Round the chances of ``docs`` (source, size > 0, chance, row) to 0 or 1.

    Columns other than these may travel in the struct ``row``. Returns row and
    up, the rounded chance. Per source, the sum of size times chance changes by
    at most half a document. The result depends on the rows and ``seed`` only."""
    draw = F.xxhash64(F.lit(seed), "row", "size")
    left = docs.select("source", F.struct(draw.alias("draw"), F.col("size").cast("double").alias("size"), F.col("chance").cast("double").alias("chance"), "row").alias("doc"))
    groups = docs.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    left = left.join(groups, left.source.eqNullSafe(groups.source)).select(left.source, "groups", F.pmod(F.col("doc.draw"), "groups").alias("group"), "doc")
    settled = None
    while True:
        # Large documents first: what is still open at the end is a small one.
        docs_of = F.sort_array(F.collect_list(F.struct((-F.col("doc.size")).alias("order"), F.col("doc.draw").alias("tie"), "doc")))
        level = left.groupBy("source", "groups", "group").agg(F.transform(docs_of, lambda x: x["doc"]).alias("docs"))
        level = saved(spark, level.select("source", "groups", "group", F.expr(_SETTLE).alias("out")), "settled")
        done = level.select(F.explode("out.settled").alias("doc")).select("doc.row", F.col("doc.chance").alias("up"))
        settled = done if settled is None else settled.union(done)
        last = level.where("groups = 1").select("out.open.row", F.round("out.open.chance").alias("up"))
        settled = settled.union(last)
        left = level.where("groups > 1").select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), F.floor(F.col("group") / GROUP).alias("group"), F.col("out.open").alias("doc"))
        if left.isEmpty():
            return settled


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: int = 3, seed: int = 0) -> DataFrame:
    """How often to take each document (doc_id, text, source), so that sources
    share the corpus by weight.

    Returns doc_id, source, size (words), source_size, target (words that its
    source should give) and copies, from 0 to ``most``. Documents without words
    are taken as often as their source's whole part says and add nothing. Null
    texts, sources and ids, and repeated rows, are kept as they are."""
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    sized = saved(spark, sized, "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, float(most))
    targets = saved(spark, targets, "targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)
    row = F.struct("doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"))
    parts = rated.select("source", "size", (F.col("rate") - F.floor("rate")).alias("chance"), row.alias("row"))
    rounded = settle(spark, parts.where("size > 0 and chance > 0"), seed)
    rounded = rounded.union(parts.where("size = 0 or chance = 0").select("row", F.lit(0.0)))
    return rounded.select("row.*", "up").withColumn("copies", (F.col("whole") + F.col("up")).cast("long")).drop("whole", "up")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed by source: words that the mix takes of each document."""
    mix = mix_sources(spark, read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
