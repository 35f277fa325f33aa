import hashlib
import random

import numpy as np
import pytest

from changelake.llm.prefix_trie import conversation_paths, conversation_trie, find_close, prefix_nodes


def brute_trie(turns):
    """Every prefix of every conversation, counted one by one."""
    convs = {}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members = {}
    for c, ts in convs.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaf = lambda m: not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below)
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        children = sum(len(m) == len(node) + 1 for m in below)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), children, sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def invented_turns(seed, convs):
    rng = random.Random(seed)
    turns = []
    for c in range(convs):
        for t in range(rng.randrange(1, 7)):
            # Chat turns made up for the test.
            turns.append((c * 7001, rng.choice([t, t, t, None]), rng.choice(["user", "bot", None]), rng.choice(["hi", "é", "", None, "well then"])))
    return turns + turns[:3] + [(None, 1, "user", "lost")]


@pytest.mark.parametrize("per_shard", [1, 7, 60, 10_000])
def test_nodes_match_all_prefixes(spark, per_shard):
    turns = invented_turns(per_shard, 70) + [(n, t, "user", "same") for n in range(1, 30) for t in range(9)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, path string")
    found = [tuple(r) for r in prefix_nodes(spark, conversation_paths(table), per_shard).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_trie(turns)


def test_empty_table_and_single_turn(spark):
    table = spark.createDataFrame([(5, None, None, None)], "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in conversation_trie(spark, table).collect()} == brute_trie([(5, None, None, None)])
    assert conversation_trie(spark, table.limit(0)).count() == 0


def test_find_close_matches_a_stack():
    rng = random.Random(1)
    for size in (1, 5, 40, 700, 9000):
        steps, excess = [], 0
        while len(steps) < 2 * size:
            up = excess == 0 or (excess < 2 * size - len(steps) and rng.random() < rng.choice([0.45, 0.6, 0.97]))
            steps.append(1 if up else -1)
            excess += steps[-1]
        stack, want = [], {}
        for at, step in enumerate(steps):
            if step == 1:
                stack.append(at)
            else:
                want[stack.pop()] = at
        opens = np.flatnonzero(np.array(steps) == 1)
        assert find_close(np.cumsum(steps), opens).tolist() == [want[o] for o in opens.tolist()]
