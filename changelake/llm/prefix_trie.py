"""Find the prefixes that conversations share, and what sharing them saves.

The distinct conversations, sorted, are dealt into shards. Each shard writes its
part of the trie as balanced parentheses, one pair per node. The close of a pair
delimits the node's subtree, so that differences of cumulative arrays give its
members, leaves and savings. A node whose subtree reaches into other shards is
on a shared spine: all its figures are sums, which are merged by its key."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.common import saved

# A path holds this many characters for each turn: a digest of role and text,
# then the text's length, both in hex.
DIGEST, TURN = 32, 40
IDS_PER_CHUNK = 10_000
BLOCK = 64
SALTS = 16
NODES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string,
    key string, parent_key string, total long, spread long, above long"""
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row (conv_id, path) per conversation of ``turns`` (conv_id, turn, role,
    text). Paths start alike as far as their conversations do."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", role, text))
    steps = turns.where("conv_id is not null").select("conv_id", F.struct(place.alias("place"), step.alias("step")).alias("step"))
    in_order = F.array_sort(F.collect_list("step"))
    return steps.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda t: t.step), "").alias("path"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the place of its match: the first later one
    with a smaller excess. Minima of blocks, and of ever larger groups of them,
    show which blocks can be skipped."""
    width = -(-len(excess) // BLOCK)
    size = 1 << max(width - 1, 0).bit_length()
    padded = np.full(size * BLOCK, -2, dtype=np.int64)
    padded[: len(excess)] = excess
    levels = [padded.reshape(-1, BLOCK).min(axis=1)]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))

    target, close = excess[opens], np.full(len(opens), -1, dtype=np.int64)

    def scan(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Look from ``at`` to the end of its block; returns rows still open."""
        left = []
        while len(rows):
            ended = at % BLOCK == 0
            left.append(rows[ended])
            rows, at = rows[~ended], at[~ended]
            hit = padded[at] < target[rows]
            close[rows[hit]] = at[hit]
            rows, at = rows[~hit], at[~hit] + 1
        return np.concatenate([*left, rows])

    first = opens + 1
    fresh = first % BLOCK == 0
    rows = np.concatenate([scan(np.flatnonzero(~fresh), first[~fresh]), np.flatnonzero(fresh)]).astype(np.int64)
    block, found = opens[rows] // BLOCK + 1, []

    def look(level: int, rows: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hit = levels[level][block] < target[rows]
        found.append((level, rows[hit], block[hit]))
        return rows[~hit], block[~hit]

    for level in range(len(levels)):
        rows, block = look(level, rows, block)
        left = block % 2 == 0
        more, beside = look(level, rows[left], block[left] + 1)
        rows, block = np.append(rows[~left], more), np.append(block[~left], beside) // 2 + 1
    for level, rows, block in found:
        for minima in reversed(levels[:level]):
            block = 2 * block + (minima[2 * block] >= target[rows])
        inside = padded.reshape(-1, BLOCK)[block] < target[rows, None]
        close[rows] = block * BLOCK + inside.argmax(axis=1)
    return close


def _common(tokens: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it."""
    common = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = tokens[start[:-1][pair] + at] != tokens[start[1:][pair] + at]
    np.minimum.at(common, pair[differ], at[differ])
    return common


def _nodes_of_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values(["path", "members"], kind="stable")
    # The last path of the shard before and the first of the one after come along
    # with no members.
    before, after = int(shard["members"].iloc[0] == 0), int(shard["members"].iloc[-1] == 0)
    paths = [p.encode() for p in shard["path"]]
    length = np.array([len(p) // TURN for p in paths], dtype=np.int64)
    start = np.cumsum(length) - length
    raw = np.frombuffer(b"".join(paths), dtype=np.uint8).reshape(-1, TURN)
    tokens = np.ascontiguousarray(raw[:, :DIGEST]).view(f"S{DIGEST}").ravel()
    chars = ((raw[:, DIGEST:] & 15) + 9 * (raw[:, DIGEST:] >> 6)).astype(np.int64) @ (16 ** np.arange(TURN - DIGEST - 1, -1, -1))
    before_turn = np.append(0, np.cumsum(chars))
    common = _common(tokens, start, length)
    known = common[0] if before else -1  # depth down to which nodes were met before
    shared = common[-1] if after else 0  # depth down to which they go on afterwards
    own = slice(before, len(paths) - after)
    shard, length, start = shard.iloc[own], length[own], start[own]
    common = np.append(-1, common[before : len(common) - after])

    # Nodes in preorder: each sequence adds those below what it shares.
    opened = length - common
    owner = np.repeat(np.arange(len(length)), opened)
    n = len(owner)
    last = np.cumsum(opened) - 1
    depth = length[owner] - last[owner] + np.arange(n)
    closed = np.append(0, length[:-1] - common[1:])
    opens = np.arange(n) + np.cumsum(closed)[owner]
    steps = np.full(2 * n, -1, dtype=np.int64)
    steps[opens] = 1
    close = find_close(np.cumsum(steps), opens)
    end = np.arange(n) + (close - opens + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[np.arange(n)]

    leaf_pairs = np.append(0, np.cumsum((steps[:-1] == 1) & (steps[1:] == -1)))
    leaves = leaf_pairs[close] - leaf_pairs[opens]
    on_last = end == n
    if after and shared == length[-1]:
        leaves -= on_last  # the next shard goes on from here
    first_path = owner == 0
    new = ~(first_path & (depth <= known))
    turn = start[owner] + depth - 1
    own_chars = np.where(depth > 0, chars[turn] if len(chars) else 0, 0)
    members, total = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    members[last] = shard["members"]
    total[last] = members[last] * (before_turn[start + length] - before_turn[start])
    above = np.where(depth > 0, before_turn[np.maximum(turn, 0)] - before_turn[start[owner]], 0)

    rank = np.sort(depth * n + np.arange(n))
    parent = np.where(depth > 0, rank[np.searchsorted(rank, (depth - 1) * n + np.arange(n)) - 1] % n, -1)
    first = np.full(n, np.iinfo(np.int64).max)
    first[last] = shard["first_id"]
    order = np.argsort(depth, kind="stable")
    for level in reversed(np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]):
        np.minimum.at(first, parent[level], first[level])

    spine = (depth == 0) | ~new | (on_last & (depth <= shared))
    key = np.full(n, None, dtype=object)
    for node in np.flatnonzero(spine):
        key[node] = hashlib.md5(shard["path"].iloc[owner[node]][: TURN * depth[node]].encode()).hexdigest()
    convs, sums, spread = below(members), below(total), below(np.where(new, own_chars, 0))
    ends = np.full(n, None, dtype=object)
    ends[last] = shard["ends"]
    return pd.DataFrame({
        "conv_id": first, "depth": depth,
        "parent_conv_id": pd.array(np.where(depth > 0, first[parent], 0), dtype="Int64"),
        "n_convs": convs, "n_children": np.bincount(parent[new & (depth > 0)], minlength=n), "n_leaves": leaves,
        "saved_tokens": sums - convs * above - spread, "ends_sha256": ends,
        "key": key, "parent_key": np.where(depth > 0, key[parent], None), "total": sums, "spread": spread, "above": above,
    })


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from its sorted chunks of conversation ids, however many."""
    path, digest, first, members = None, None, 0, 0
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            if row.path != path:
                if path is not None:
                    rows.append((path, first, members, digest.hexdigest()))
                path, first, members, digest = row.path, row.first_id, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row.ids.encode())
            members += row.members
        yield pd.DataFrame(rows, columns=["path", "first_id", "members", "ends"])
    if path is not None:
        yield pd.DataFrame([(path, first, members, digest.hexdigest())], columns=["path", "first_id", "members", "ends"])


def _sequences(paths: DataFrame) -> DataFrame:
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    chunks = paths.groupBy("path", chunk.alias("chunk")).agg(ids.alias("ids"), F.min("conv_id").alias("first_id"), F.count("*").alias("members"))
    return chunks.repartition("path").sortWithinPartitions("path", "chunk").mapInPandas(_digest_ends, "path string, first_id long, members long, ends string")


def prefix_nodes(spark: SparkSession, paths: DataFrame, turns_per_shard: int = 500_000) -> DataFrame:
    """The trie over the rows (conv_id, path) of :func:`conversation_paths`."""
    sequences = saved(spark, _sequences(paths), "sequences")
    turns = sequences.agg(F.sum(F.length("path") / TURN + 1)).first()[0] or 0
    shards = sequences.repartitionByRange(int(turns // turns_per_shard) + 1, "path").withColumn("shard", F.spark_partition_id())
    shards = saved(spark, shards, "trie-shards")
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    by_shard = Window.orderBy("shard")  # one row per shard
    beside = edges.select("shard", F.lag("high").over(by_shard).alias("last"), F.lead("low").over(by_shard).alias("next"))
    beside = beside.select("shard", F.explode(F.array("last", "next")).alias("path")).where("path is not null")
    beside = beside.select("path", F.lit(0).alias("first_id"), F.lit(0).alias("members"), F.lit(None).alias("ends"), "shard")
    nodes = saved(spark, shards.union(beside).groupBy("shard").applyInPandas(_nodes_of_shard, NODES), "trie-nodes")

    total = lambda name: F.sum(name).alias(name)
    spine = nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *map(total, ["n_convs", "n_children", "n_leaves", "total", "spread"]),
        F.max("above").alias("above"), F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key"),
    )
    spine = saved(spark, spine.withColumn("saved_tokens", F.expr("total - n_convs * above - spread")), "spines")
    # Nodes below a spine learn their parent's smallest member from the merged one.
    rest = [c for c in RESULT if c != "parent_conv_id"]
    inner = nodes.where("key is null")
    open_ends = inner.where("parent_key is not null").select(*rest, "parent_key").union(spine.select(*rest, "parent_key"))
    open_ends = open_ends.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)))
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), salts.alias("salt"))
    joined = open_ends.join(parents, ["parent_key", "salt"], "left")
    return inner.where("parent_key is null").select(*RESULT).union(joined.select(*RESULT)).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def conversation_trie(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns (role and text) that some
    conversations have in common; the root, at depth 0, for all. Returns per
    node: conv_id, the smallest member; parent_conv_id, that of its parent (null
    for the root); n_convs, the members; n_children; n_leaves, the nodes without
    children in its subtree, itself included; saved_tokens, the characters that
    need no second reading if each node of the subtree is read once; ends_sha256,
    a digest of the ids (ascending, joined by commas) of the members that end here.

    Turns are ordered by turn, nulls first, then by role and text; a repeated row
    is a further turn. A null role or text is empty. Rows without conv_id are left
    out, other columns ignored, and an empty table has no nodes. A row holds 40
    bytes for each turn of its conversation."""
    return prefix_nodes(spark, conversation_paths(turns))
