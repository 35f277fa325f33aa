import random

from changelake.llm.components import connected_components
from changelake.llm.near_duplicates import _between_groups, near_duplicate_groups, shingle_set, words_of


def brute_groups(rows, width, percent):
    """Groups by comparing every pair of texts."""
    sets = {i: set(shingle_set(words_of(t), width).tolist()) for i, t in rows}
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    group[a] = group[b] = low
                    changed = True
    return group


def test_groups_match_all_pairs(spark, docs_of):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 12, 60, 300]))]
        for copy in range(6):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = f"e{rng.randrange(900)}"
            rows.append((len(rows), " ".join(edited)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "One"), (104, "one\t"), (105, "one two")]
    for width, percent in ((3, 85), (5, 80)):
        found = near_duplicate_groups(spark, docs_of(rows), width, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == brute_groups(rows, width, percent)
        assert len(found) == len(rows)


def test_links_inside_a_family_below_the_limit(spark, docs_of):
    # Any two texts share a template and stay below the limit, but for each text
    # and its partner, which have some of their own words in common too.
    template = [f"t{n}" for n in range(1000)]
    own = lambda i: [f"p{i // 2}_{n}" for n in range(30)] + [f"o{i}_{n}" for n in range(80)]
    rows = [(i, " ".join(template + own(i))) for i in range(240)]
    found = near_duplicate_groups(spark, docs_of(rows), 1, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_a_large_family_is_not_compared_pair_by_pair(spark, docs_of):
    # Each text has the template and words of its own: too few in common to link.
    texts = [(i, 0, " ".join([*(f"t{n}" for n in range(300)), *(f"o{i}_{n}" for n in range(34))])) for i in range(400)]
    rows = [(i, i, text) for i, _, text in texts]
    pairs = _between_groups(spark, spark.createDataFrame(rows, "doc_id long, group long, text string"), 1, 85)
    assert pairs.count() < len(rows)


def test_many_copies_and_empty_table(spark, docs_of):
    same = [(i, "the same few words again and again") for i in range(500)]
    found = near_duplicate_groups(spark, docs_of([*same, (None, "the same few words again and again")])).collect()
    assert len(found) == 501 and {r.component_id for r in found if r.doc_id is not None} == {0}
    assert near_duplicate_groups(spark, docs_of([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}
