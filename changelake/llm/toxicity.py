"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters and digits that
stand for letters all map to one plain letter. One Aho-Corasick pass then
finds every lexicon entry. Harmless phrases cancel the entries inside them, and
the summed weights are set against the length of the text. The lexicon is a
short list of insults plus the word starts that labelled documents teach."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import saved
from changelake.sources.tables import read_table

# Insults that count without any labelled examples.
INSULTS = ["idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "trash", "clown"]
# Harmless phrases that hold one of them.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish", "pond scum", "idiot proof", "sore loser"]

# Cyrillic and Greek letters beside the Latin letters they look like, then
# digits and signs beside the letters they stand for.
_LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁαβεικνορτυχ", "abeijkmhopcstyxdabeiknoptux"))
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}
_ACCENTED = {c: d for c in map(chr, range(0xC0, 0x250)) if (d := unicodedata.normalize("NFKD", c)[0]).isascii()}
_FOLD = str.maketrans({**_ACCENTED, **_LOOKALIKES, **_SUBSTITUTES, "​": "", "­": ""})
_WORD = re.compile(r"[^\W\d_]{3,}")

START, LONGEST = 3, 12


def fold(text: str) -> str:
    """Plain letters for their variants; l, 1 and i count as one letter."""
    return text.lower().translate(_FOLD)


def word_starts(words: Iterable[str]) -> Iterator[str]:
    """The words' beginnings of 3 to 12 letters, short of the whole word, and
    the whole words, which end in a blank."""
    for word in words:
        for n in range(START, min(len(word), LONGEST + 1)):
            yield word[:n]
        yield word + " "


def _teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            uses, docs = Counter(), Counter()
            for text in texts:
                words = Counter(_WORD.findall(fold(text or "")))
                own = Counter()
                for word, n in words.items():
                    for start in word_starts([word]):
                        own[start] += n
                uses.update({start: min(n, 3) for start, n in own.items()})
                uses[""] += sum(words.values())
                docs.update(own.keys())
            yield pd.DataFrame({"start": uses.keys(), "toxic": int(toxic), "uses": uses.values(), "docs": [docs[s] for s in uses]})


def learn_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame, per_class: int = 4000, most: int = 2000) -> dict[str, float]:
    """Word starts that mark toxic documents, with the log of how many times as
    often a toxic document uses them.

    At most ``per_class`` labelled documents of either class are read, chosen by
    the hash of their id, so the sample and the lexicon (``most`` entries) keep
    their size whatever the corpus. An entry must be used in four toxic
    documents or more, over twelve times as often as in others, and too often
    for chance; a document counts for three uses at most. Labels other than 0 and 1 and rows without an id are ignored;
    without labels of both classes the lexicon is empty."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").dropDuplicates(["text"])
    counts = sample.select("text", "toxic").mapInPandas(_teach, "start string, toxic int, uses long, docs long")
    of = lambda column, k: F.sum(F.when(F.col("toxic") == k, F.col(column)).otherwise(0))
    table = saved(spark, counts.groupBy("start").agg(of("uses", 1).alias("p"), of("uses", 0).alias("n"), of("docs", 1).alias("docs")), "word-starts")
    total = table.where("start = ''").first()
    if not total or not total["p"] or not total["n"]:
        return {}
    share = total["p"] / (total["p"] + total["n"])
    odds = F.log((F.col("p") + 0.5) / (F.col("n") + 0.5) * (1 - share) / share)
    surprise = F.col("p") * F.log(F.col("p") / (F.col("p") + F.col("n")) / share)
    strong = table.where("start != '' and docs >= 4").select("start", odds.alias("odds"), surprise.alias("surprise")).where("odds > 2.5 and surprise > 18")
    lexicon: dict[str, float] = {}
    taken: set[str] = set()
    for row in strong.orderBy(F.desc("surprise"), F.length("start"), "start").limit(most).collect():
        starts = {row["start"][:n] for n in range(START, len(row["start"]) + 1)}
        if row["start"] not in taken and not starts & lexicon.keys():
            lexicon[row["start"]] = row["odds"]
            taken |= starts
    return lexicon


def build_automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """Finds the lexicon's entries, the insults and the harmless phrases. An
    entry holds its length, whether it is a whole word, and its weight."""
    found = ahocorasick.Automaton()
    for entry, weight in ({fold(word): 6.0 for word in INSULTS} | {e.strip(): w for e, w in lexicon.items()}).items():
        found.add_word(entry, (len(entry), entry + " " in lexicon, weight))
    for phrase in EXCEPTIONS:
        found.add_word(fold(phrase), (len(phrase), False, 0.0))
    found.make_automaton()
    return found


def toxicity(text: str | None, automaton: ahocorasick.Automaton, half: float) -> float:
    """Score from 0 to 1: 0.5 where the weight per 100 words equals ``half``.
    Entries count at the start of a word only."""
    if not text:
        return 0.0
    text = fold(text)
    hits, harmless = [], []
    for end, (length, whole, weight) in automaton.iter(text):
        start = end - length + 1
        if (start == 0 or not text[start - 1].isalpha()) and not (whole and text[end + 1 : end + 2].isalpha()):
            (hits if weight else harmless).append((start, end, weight))
    total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless))
    rate = 100 * total / (20 + len(text) / 6)
    return rate / (rate + half)


def toxicity_of(text: Column, lexicon: dict[str, float], half: float = 1.1) -> Column:
    """The toxicity of whole texts, from 0 to 1; null and empty texts have 0."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            yield pd.Series([toxicity(t, automaton, half) for t in batch], dtype="float64")

    return scores(text)


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the labels is held out, so that
    the scores can be judged."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    lexicon = learn_lexicon(spark, docs, labels.where(~in_test_fold()))
    scores = docs.select("doc_id", toxicity_of(F.col("text"), lexicon).alias("score"))
    return scores.select("doc_id", in_test_fold().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
