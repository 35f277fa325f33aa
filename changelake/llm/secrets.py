"""Find secrets in texts with fixed patterns and two character models.

The patterns find assignments of passwords, access keys and long hexadecimal
strings. The models add what no pattern names: one is a Markov chain of random
strings, the other of ordinary identifiers, both over pairs of characters. A
long token that the first explains much better than the second is a secret."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved
from changelake.sources.tables import read_table

# Pattern of each kind, and what its matches must be like to count.
KEYWORDS = r"password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i:({KEYWORDS}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
TOKEN = "[A-Za-z0-9+/_=-]{20,}"

# The models cover the characters from '+' to 'z'.
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1
# So many observations does the frequency of a single character count for.
BACKOFF = 10.0


def spans(text: Column, matches: Column, pieces: Column) -> Column:
    """Start, end (in code points) and text of each match, given the pieces of
    the text between the matches."""
    lengths = F.transform(matches, lambda m, i: F.struct(F.char_length(F.get(pieces, i)).alias("gap"), F.char_length(m).alias("len"), m.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        found = F.struct(begin.alias("start"), (begin + x["len"]).alias("end"), x["hit"].alias("hit"))
        return F.struct((begin + x["len"]).alias("at"), F.concat(acc["out"], F.array(found)).alias("out"))

    return F.aggregate(lengths, start, step)["out"]


def with_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add an array column of spans for each named pattern; it holds the
    leftmost matches that don't overlap."""
    none = F.expr("cast(array() as array<string>)")
    hit = {name: F.regexp_like("text", F.lit(pattern)) for name, pattern in patterns.items()}
    found = docs.select("*", *(F.when(hit[n], F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none).alias(f"{n}_hits") for n, p in patterns.items()), *(F.when(hit[n], F.split("text", p)).otherwise(none).alias(f"{n}_pieces") for n, p in patterns.items()))
    return found.select(*docs.columns, *(spans(F.col("text"), F.col(f"{n}_hits"), F.col(f"{n}_pieces")).alias(n) for n in patterns))


def base_spans(docs: DataFrame) -> DataFrame:
    """Spans of the fixed patterns; an assigned value has 6 characters at least."""
    value = lambda span: F.regexp_extract(span["hit"], ASSIGN, 2)
    return with_spans(docs, PATTERNS).withColumn("assign", F.filter("assign", lambda s: F.char_length(value(s)) >= 6))


def codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)


def train(spark: SparkSession, samples: DataFrame) -> list[float]:
    """Learn both chains from ``samples`` (token, random boolean), whose tokens
    hold only characters that TOKEN allows.

    Returns, for every pair of characters, the log of how much likelier the
    second follows the first in a random string. Rare pairs lean
    on how common the second is by itself.
    Null tokens and labels are ignored. The table has 80 by 80 entries."""
    steps = samples.where("token is not null and random is not null").select("random", codes(F.col("token")).alias("codes")).select(
        "random", F.explode(F.expr("transform(slice(codes, 2, size(codes)), (c, i) -> codes[i] * 1000 + c)")).alias("step")
    )
    counts = {True: {}, False: {}}
    for random, step, n in steps.groupBy("random", "step").agg(F.count("*")).collect():  # at most 2 * 80 * 80 rows
        counts[random][divmod(step, 1000)] = n
    after = {k: [0.0] * CODES for k in counts}
    single = {k: [0.5] * CODES for k in counts}
    for k, seen in counts.items():
        for (a, b), n in seen.items():
            after[k][a] += n
            single[k][b] += n
        total = sum(single[k])
        single[k] = [n / total for n in single[k]]

    def chance(k: bool, a: int, b: int) -> float:
        return (counts[k].get((a, b), 0) + BACKOFF * single[k][b]) / (after[k][a] + BACKOFF)

    return [round(math.log(chance(True, a, b) / chance(False, a, b)), 3) for a in range(CODES) for b in range(CODES)]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains ``token``."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    return F.aggregate(
        codes(token),
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.when(acc["last"] < 0, 0.0).otherwise(F.get(table, acc["last"] * CODES + c))).alias("sum")),
        lambda acc: acc["sum"],
    )


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Tokens for training, labelled by the patterns: the secrets that they find
    are random strings, in either case of letters, and all other words and
    numbers of six characters and more are ordinary."""
    found = base_spans(docs)
    secret = F.transform(F.concat("assign", "access", "hex"), lambda s: F.regexp_extract(s["hit"], r"[A-Za-z0-9+/_=-]+$", 0))
    random = found.select(F.explode(secret).alias("token")).where("length(token) >= 16")
    plain = F.regexp_extract_all(F.regexp_replace("text", rf"{ASSIGN}|AKIA[A-Z0-9]+|[0-9A-Fa-f]{{24,}}", " "), F.lit("[A-Za-z0-9_=/+-]{6,}"), F.lit(0))
    ordinary = docs.select(F.explode(plain).alias("token"))
    return random.union(random.select(F.upper("token"))).withColumn("random", F.lit(True)).union(ordinary.withColumn("random", F.lit(False)))


def find_secrets(docs: DataFrame, model: list[float], margin: float = 12.0) -> DataFrame:
    """Add to ``docs`` (text) the arrays assign, access, hex and random of spans.

    Random spans are tokens of 20 characters and more whose log-likelihood ratio
    exceeds ``margin`` and that no pattern has found. Null and empty texts have
    no spans. Other columns stay, unless they have one of the names above."""
    names = [*PATTERNS, "random"]
    found = base_spans(docs.drop(*names).withColumn("text", F.coalesce("text", F.lit(""))))
    tokens = with_spans(found, {"random": TOKEN})
    known = F.concat("assign", "access", "hex")
    return tokens.withColumn(
        "random",
        F.filter("random", lambda t: (log_ratio(t["hit"], model) > margin) & ~F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))),
    )


def _named(kind: str, rank: int) -> Column:
    name = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), name(s).alias("name")))


def listed(kinds: list[str]) -> Column:
    """The spans as kind:start:end, by start and then by kind as listed."""
    ranked = F.concat(*(_named(kind, rank) for rank, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.sort_array(ranked), lambda s: s["name"]), ",")


def document_secrets(spark: SparkSession, tables_dir: str, training_docs: int = 20_000) -> DataFrame:
    """Secrets in every document of the corpus. The models learn from about
    ``training_docs`` documents, picked by the hash of their id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    share = min(1.0, training_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = train(spark, saved(spark, labelled_samples(sample), "tokens"))
    found = find_secrets(docs, model)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed([*PATTERNS]), 256).alias("base_sha256"),
        listed([*PATTERNS, "random"]).alias("spans"),
    )
