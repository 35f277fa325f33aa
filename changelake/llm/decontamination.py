"""Find passages of test sets in a corpus, edited copies included.

An alignment (Smith-Waterman over words) of a passage with a test item decides
by its score. What to align comes from a join on rare n-grams: pairs of words
that stand next to each other or have one word between them. An alignment that
scores enough matches a least number of such pairs, whatever was changed, so
some of the item's rarest pairs are always among them. The join on those loses
no copy, and an item's common pairs are never looked up.

Tasks that read the corpus know the wanted pairs only as a bitmap of fixed
size. A larger test set lets more pairs pass by chance, which the join then
removes; the corpus is read twice, however large the test set is."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from changelake.llm.common import saved
from changelake.llm.near_duplicates import words_of
from changelake.sources.tables import read_table

PASSAGE = 3
MATCH, MISS, GAP = 2, -1, 1
# The bitmap has 2 to the power of this many bits: 16 MB.
SLOT_BITS = 27
PAGE_BITS = 32_768
_ODD = np.uint64(0x9E3779B97F4A7C15)
Batches = Iterator[pd.DataFrame]


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * _ODD) ^ second
    return ((mixed ^ (mixed >> np.uint64(31))) * _ODD).view(np.int64)


def pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word pairs of a text, and the position of each one's first word. A text
    of one or two words has one pair, which no longer text has."""
    if len(codes) < PASSAGE:
        whole = _pair(codes[:1] + np.uint64(len(codes)), codes[-1:])
        return whole, np.zeros(len(whole), dtype=np.int64)
    at = np.arange(len(codes))
    return np.concatenate([_pair(codes[:-1], codes[1:]), _pair(codes[:-2], codes[2:])]), np.concatenate([at[:-1], at[:-2]])


def limits(length: int, least: float) -> tuple[int, int, int, int]:
    """What an item of ``length`` words asks of a copy: the least score (floor),
    how many of its seeds meet there (quorum), within how many words (span), and
    at how many of its words seeds must start.

    With m words matched, at most 2m - floor others are changed, added or left
    out. Two neighbouring matches form a pair unless two or more of those lie
    between them, so at least floor / 2 - 1 pairs are matched, each with a first
    word of its own. All but floor / 2 - 1 - quorum first words therefore catch
    ``quorum`` of them. This holds for any choice; rare pairs only save work."""
    if length < PASSAGE:
        return MATCH * length, 1, length, 1
    floor = max(ceil(least * MATCH * length - 1e-9), MATCH * (PASSAGE - 1) + 1)
    matched = -(-floor // MATCH) - 1
    quorum = min(matched, 1 + length // 8)
    return floor, quorum, length + (MATCH * length - floor) // GAP, length - 1 - matched + quorum


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in
    ``window``."""
    steps = GAP * np.arange(len(window) + 1)
    row, best, end = np.zeros(len(window) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(window == word, MATCH, MISS))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams.view(np.uint64) >> np.uint64(64 - SLOT_BITS)


def bitmap_of(grams: DataFrame) -> np.ndarray:
    """One bit for each possible slot of a pair, set where ``gram`` has one."""
    slot = F.shiftrightunsigned("gram", 64 - SLOT_BITS)
    pages = grams.groupBy(F.floor(slot / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(slot % PAGE_BITS).alias("bits"))
    bitmap = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for page, bits in pages.collect():
        start = page * PAGE_BITS // 8
        bitmap[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def _known(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slots = _slots(grams)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _read_items(least: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            codes = [word_codes(text) for text in batch["text"]]
            rows = [(i, c.view(np.int64), *limits(len(c), least)) for i, c in zip(batch["item_id"], codes) if len(c)]
            yield pd.DataFrame(rows, columns=["item_id", "item_words", "floor", "quorum", "span", "n_starts"])

    return run


def _item_pairs(batches: Batches) -> Batches:
    for batch in batches:
        for item, words in zip(batch["item"], batch["item_words"]):
            grams, starts = pairs(np.asarray(words, dtype=np.int64).view(np.uint64))
            yield pd.DataFrame({"item": item, "start": starts, "gram": grams})


def _count_pairs(bitmap: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [np.empty(0, dtype=np.int64)]
            for text in batch["text"]:
                grams, _ = pairs(word_codes(text))
                found.append(grams[_known(bitmap, grams)])
            grams, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"gram": grams, "uses": uses})

    return run


def _cut_passages(bitmap: np.ndarray, quorum: int, span: int) -> Callable[[Batches], Batches]:
    """Stretches of a text with at least ``quorum`` seeds within ``span`` words,
    and as much text around them as an alignment may reach."""

    def stretches(places: np.ndarray) -> Iterator[tuple[int, int]]:
        first = np.unique(places)
        ahead = first[quorum - 1 :]
        met = first[: len(ahead)][ahead - first[: len(ahead)] < span]
        if len(met):
            breaks = np.flatnonzero(np.diff(met) > 2 * span) + 1
            for run in np.split(met, breaks):
                yield max(int(run[0]) - span, 0), int(run[-1]) + span

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                codes = word_codes(text)
                grams, places = pairs(codes)
                known = _known(bitmap, grams)
                grams, places = grams[known], places[known]
                for start, stop in stretches(places):
                    inside = (places >= start) & (places < stop)
                    rows.append((doc_id, text_hash, start, codes[start:stop].view(np.int64), grams[inside], places[inside] - start))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "first_word", "words", "grams", "places"])

    return run


def _align(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            item, window = np.asarray(row.item_words), np.asarray(row.words)
            known = np.append(0, np.cumsum(np.isin(window, item)))
            span = min(row.span, len(window))
            if MATCH * (known[span:] - known[: len(known) - span]).max() < row.floor:
                continue
            score, end = align(item, window)
            if score >= row.floor:
                begin = max(end - len(item), 0)
                rows.append((row.doc_id, row.text_hash, row.item_id, score / (MATCH * len(item)), row.first_word + begin, end - begin))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "item_id", "score", "first_word", "n_words"])


def choose_seeds(items: DataFrame, grams: DataFrame, uses: DataFrame) -> DataFrame:
    """The pairs (item, gram) to look up: of each item, those at the
    ``n_starts`` words whose pairs the corpus uses least."""
    starts = (
        grams.join(uses, "gram", "left")
        .groupBy("item", "start")
        .agg(F.sum(F.coalesce("uses", F.lit(0))).alias("uses"), F.collect_set("gram").alias("grams"))
    )
    rarest = F.row_number().over(Window.partitionBy("item").orderBy("uses", "start"))
    chosen = starts.withColumn("rarity", rarest).join(items.select("item", "n_starts", "quorum", "span"), "item").where("rarity <= n_starts")
    return chosen.select("item", "quorum", "span", F.explode("grams").alias("gram")).distinct()


def leaked_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that hold a test item (item_id, text), whole or
    edited.

    Returns one row per document and item: text_hash (``xxhash64`` of the text,
    which tells rows with the same id apart), score, the alignment's score as a
    share of a perfect copy's (at least ``least``), and the words of the
    document where it lies. Case and white space don't count. A match has three
    words of the item at least; an item of one or two words is no passage, and
    only a document that consists of it holds it. Null or empty texts on either
    side match nothing, nor do items without an id; repeated rows give one
    result; other columns are ignored."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = items.mapInPandas(_read_items(least), "item_id long, item_words array<long>, floor int, quorum int, span int, n_starts int")
    items = saved(spark, items.withColumn("item", F.monotonically_increasing_id()), "test_items")
    grams = saved(spark, items.select("item", "item_words").mapInPandas(_item_pairs, "item long, start int, gram long"), "test_pairs")

    # As text, since pandas rounds large numbers in a column with nulls.
    docs = docs.where("text is not null").select(F.col("doc_id").cast("string"), "text", F.xxhash64("text").alias("text_hash"))
    uses = docs.select("text").mapInPandas(_count_pairs(bitmap_of(grams)), "gram long, uses long").groupBy("gram").agg(F.sum("uses").alias("uses"))
    seeds = saved(spark, choose_seeds(items, grams, uses), "test_seeds")

    quorum, span = seeds.agg(F.min("quorum"), F.max("span")).first()
    passages = docs.mapInPandas(
        _cut_passages(bitmap_of(seeds), quorum or 1, span or 1),
        "doc_id string, text_hash long, first_word long, words array<long>, grams array<long>, places array<int>",
    )
    passages = saved(spark, passages.withColumn("passage", F.monotonically_increasing_id()), "passages")

    hits = passages.select("passage", F.explode(F.arrays_zip("grams", "places")).alias("hit")).select("passage", "hit.grams", "hit.places")
    met = (
        hits.join(seeds, F.col("grams") == F.col("gram"))
        .groupBy("passage", "item", "quorum", "span")
        .agg(F.array_sort(F.collect_set("places")).alias("places"))
        .where("size(places) >= quorum")
    )
    # A copy begins less than a span before its first seed and ends less than a
    # span after it, so three cells of that width around the seed's hold it.
    cells = F.expr("array_distinct(transform(filter(places, (x, i) -> get(places, i + quorum - 1) - x < span), x -> x div span))")
    places = met.select("passage", "item", "span", F.explode(cells).alias("cell")).withColumn("start", F.expr("greatest(cell - 1, 0) * span"))
    windows = places.join(passages.drop("grams", "places"), "passage").select(
        "item", "span", "doc_id", "text_hash", (F.col("first_word") + F.col("start")).alias("first_word"),
        F.expr("slice(words, int(start) + 1, int((cell + 2) * span - start))").alias("words"),
    )
    found = windows.join(items.select("item", "item_id", "item_words", "floor"), "item").mapInPandas(
        _align, "doc_id string, text_hash long, item_id long, score double, first_word long, n_words long"
    )
    best = F.max(F.struct("score", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id", "text_hash").agg(best).select(
        F.col("doc_id").cast("long"), "item_id", "best.score", (-F.col("best.back")).alias("first_word"), "best.n_words", "text_hash"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus that holds an item of the benchmark."""
    return leaked_passages(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
