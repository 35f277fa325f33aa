import math
import random

from pyspark.sql import functions as F

from changelake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, length string, bucket string"


def brute_negatives(rows, is_anchor, top=5, low=80, high=100):
    """Every anchor against every row."""
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, *_ in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = set()
    for a in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-score(a, r), r[0], r[1]) for r in rows if r[0] != a[0])
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:top]:
            fits = [(i, -n) for n, i, label in ranked if label != a[1] and low * -p <= 100 * -n <= high * -p]
            found |= {(a[0], positive, rank + 1, i, -p, n) for rank, (i, n) in enumerate(fits[:top])}
    return found


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for n in range(600):
        size, noise = rng.choice([0.1, 1, 1, 3]), rng.choice([0.02, 0.2, 2])
        rows.append((n, rng.randrange(4), [size * (x + rng.gauss(0, noise)) for x in rng.choice(centres)]))
    # Ties, zeros, shorter vectors, and rows that take no part.
    rows += [(1000 + n, n % 3, [0.5] * 8) for n in range(60)] + [(2000, 1, [0.0] * 8), (2020, 2, [1.0, -1.0]), (2040, 9, [1.0] * 8)]
    rows += [(3000, None, [1.0] * 8), (3020, 1, None), (3040, 1, [1.0, None]), (3060, 1, [math.nan] * 8), (3080, 1, [math.inf] * 8), (None, 1, [1.0] * 8)]
    rounded = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).collect()
    table = spark.createDataFrame(rounded + rounded[:5], SCHEMA)
    want = brute_negatives(rounded, lambda i: i % 20 == 0)
    for bucket_rows, block_rows in ((8192, 4096), (100, 13)):
        found = [tuple(r) for r in hard_negatives(spark, table, F.col("vec_id") % 20 == 0, bucket_rows=bucket_rows, block_rows=block_rows).collect()]
        assert len(found) == len(want) and set(found) == want
    assert hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0
