"""Deal documents into shards of equal row counts that keep linked documents
together, by balanced label propagation.

Every document starts in a shard drawn from its hash. The documents of one link
group that start in the same shard form a cell. In each round, a group's cells
move towards the shards that hold most of the group, as far as these shards'
quotas allow, until hardly any rows move. At the end, shards that are too full hand rows to those that are
not, unlinked documents first, so that counts differ by one at most."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.common import saved
from changelake.sources.tables import read_table

ROWS_PER_RUN = 200_000
# Cells of a group in each shard at first: small ones fit into small gaps.
CELLS = 16


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), (at + 1).cast("int"))


def _propagate(spark: SparkSession, cells: DataFrame, capacity: float, shards: int) -> DataFrame:
    """Move the cells (link, origin, rows, members, shard) of linked documents until
    a round moves hardly any rows. Only they count against a shard's capacity:
    unlinked documents can make room."""
    full: list[int] = []
    turn, least_moved, idle = 0, float("inf"), 0
    while idle < 3:
        crowded = F.col("shard").isin(full)
        held = cells.groupBy("link", "shard").agg(F.sum("rows").alias("held"))
        best = F.array_sort(F.collect_list(F.struct(crowded.alias("full"), (-F.col("held")).alias("held"), "shard")))
        # A group gets as many homes as its rows outside full shards need.
        needed = F.greatest(F.lit(1), F.ceil(F.sum(F.when(~crowded, F.col("held"))) / capacity)).cast("int")
        home = held.groupBy("link").agg(F.coalesce(needed, F.lit(1)).alias("needed"), F.transform(best, lambda b: b.shard).alias("best"))
        home = home.select("link", F.slice("best", 1, F.col("needed")).alias("homes"))
        # What a group too large for one shard has put into full ones stays there.
        stay = F.array_contains("homes", F.col("shard")) | ((F.col("members") > capacity) & crowded)
        wish = cells.join(home, "link").withColumn("home", F.when(stay, F.col("shard")).otherwise(F.element_at("homes", F.floor(F.col("origin") / shards).cast("int") % F.size("homes") + 1)))
        wish = saved(spark, wish.drop("homes"), "moves")
        flows = wish.groupBy("shard", "home").agg(F.sum("rows").alias("rows")).collect()  # at most shards squared
        load, into, out = [0] * shards, [0] * shards, [0] * shards
        for shard, target, rows in flows:
            load[shard] += rows
            if target != shard:
                into[target] += rows
                out[shard] += rows
        room = [max(0.0, capacity - n + min(o, i)) for n, o, i in zip(load, out, into)]
        moved = sum(min(r, i) for r, i in zip(room, into))
        if moved <= sum(load) / 1000:
            break
        idle = 0 if moved < least_moved else idle + 1
        least_moved = min(moved, least_moved)
        share = [int(1e6 * min(1.0, r / i)) if i else 0 for r, i in zip(room, into)]
        moves = F.pmod(F.xxhash64("link", "origin", F.lit(turn)), F.lit(1_000_000)) < _pick(share, F.col("home"))
        full = [k for k, n in enumerate(load) if n >= 0.95 * capacity]
        cells, turn = wish.withColumn("shard", F.when(moves, F.col("home")).otherwise(F.col("shard"))).drop("home"), turn + 1
    return saved(spark, cells, "cells")


def shard_documents(spark: SparkSession, docs: DataFrame, link: Column, shards: int) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard) to
    every row of ``docs``; row counts of shards differ by one at most.

    Rows with equal ``link`` are linked and share a shard where they fit; a null
    links with nothing. A group larger than a shard is spread over several. All
    columns stay, except that shard and slot are replaced; repeated rows and
    nulls are kept. An empty table gives an empty result."""
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.xxhash64(link, link.isNull()).alias("link"), link.isNotNull().alias("linked"), F.xxhash64(*(F.col(f"`{c}`") for c in kept)).alias("draw"))
    rows = rows.withColumn("origin", F.pmod("draw", F.lit(shards * CELLS)).cast("int"))
    start = F.col("origin") % shards
    cells = saved(spark, rows.groupBy("link", "linked", "origin").agg(F.count("*").alias("rows")), "cells")
    total = cells.agg(F.sum("rows")).first()[0]
    if not total:
        return docs.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    groups = cells.where("linked").groupBy("link").agg(F.sum("rows").alias("members")).where("members > 1")
    linked = saved(spark, cells.join(groups, "link").select("link", "origin", "rows", "members", start.alias("shard")), "cells")
    placed = _propagate(spark, linked, total / shards, shards)

    # Number the rows of each shard in runs of bounded length: first the groups
    # that fit a shard, then larger ones, then documents without links.
    parts = -(-total // (shards * ROWS_PER_RUN))
    rank = F.when(F.col("members").isNull(), 2).when(F.col("members") > total / shards, 1).otherwise(0)
    dealt = rows.join(placed.select("link", "origin", "members", "shard"), ["link", "origin"], "left").select(
        "row", "draw", F.coalesce("shard", start).alias("shard"), (rank * parts + F.pmod("draw", F.lit(parts))).alias("run")
    )
    runs = saved(spark, dealt.groupBy("shard", "run").agg(F.count("*").alias("rows")), "runs")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"), "rows")
    full = dict(runs.groupBy("shard").agg(F.sum("rows")).collect())
    load = [full.get(k, 0) for k in range(shards)]
    due = [total // shards + (k < total % shards) for k in range(shards)]
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("draw")) - 1
    numbered = dealt.withColumn("place", place).join(F.broadcast(runs.drop("rows")) if parts * shards < 10_000 else runs.drop("rows"), ["shard", "run"])
    numbered = numbered.select("row", "shard", (F.col("first") + F.col("place")).alias("slot"))

    # Row number n among all surplus rows fills gap number n among all shards.
    over = [0, *accumulate(max(0, a - b) for a, b in zip(load, due))]
    gaps = [0, *accumulate(max(0, b - a) for a, b in zip(load, due))]
    surplus = F.col("slot") - _pick(due, F.col("shard")) + _pick(over, F.col("shard"))
    taker = F.size(F.filter(F.array(*(F.lit(g).cast("long") for g in gaps[1:])), lambda g: g <= F.col("surplus")))
    final = numbered.withColumn("surplus", F.when(F.col("slot") >= _pick(due, F.col("shard")), surplus)).withColumn("taker", taker)
    moved = F.col("surplus").isNotNull()
    return final.select(
        "row.*",
        F.when(moved, F.col("taker")).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(moved, _pick(load, F.col("taker")) + F.col("surplus") - _pick(gaps, F.col("taker"))).otherwise(F.col("slot")).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus in 40 shards of equal row counts; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    dealt = shard_documents(spark, docs, F.struct("text_hash", "size"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
