import hashlib
import random
import re
import string
from collections import defaultdict

from pyspark.sql import functions as F

from changelake.llm import secrets
from changelake.llm.decontamination import leaked_passages
from changelake.llm.fingerprints import compare_neighbours
from changelake.llm.quality import score_quality
from changelake.llm.repeated_lines import drop_repeated_lines
from changelake.llm.toxicity import learn_lexicon, toxicity_of

ODD_TEXTS = [None, "", " ", "\n\n", "é", "日本語のテキスト", "a" * 50_000, "😀 one"]


def test_repeated_lines_match_a_plain_count(spark, docs_of):
    rng = random.Random(5)
    lines = [f"line number {n} " + "x" * (20 + n * 2) for n in range(20)]
    rows = [(i, "\n".join(rng.choice([" %s\t", "%s"]) % rng.choice([l, l.upper()]) for l in rng.choices(lines, k=5))) for i in range(40)]
    rows += list(enumerate(ODD_TEXTS, 100))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    drop = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    assert drop
    expected = {i: [line for line in (t or "").split("\n") if drop.get(key(line), i) == i] for i, t in rows}
    found = drop_repeated_lines(spark, docs_of(rows)).collect()
    assert {r.doc_id: r.text for r in found} == {i: "\n".join(kept) for i, kept in expected.items()}
    assert {r.doc_id: r.n_lines - r.n_dropped for r in found} == {i: len(kept) for i, kept in expected.items()}
    assert drop_repeated_lines(spark, docs_of([])).count() == 0


def test_rows_that_share_an_id_keep_their_own_lines(spark, docs_of):
    common = "a line that is long enough and that many documents have in common"
    rows = [(i, common) for i in range(5, 10)] + [(1, f"{common}\nonly here"), (1, "a line of its own\nand another"), (1, common)]
    found = drop_repeated_lines(spark, docs_of(rows)).where("doc_id in (1, 9)").collect()
    assert sorted((r.doc_id, r.n_dropped, r.text) for r in found) == [(1, 0, "a line of its own\nand another"), (1, 1, ""), (1, 1, "only here"), (9, 0, common)]


def test_leaked_passages_and_edited_copies(spark, docs_of):
    rng = random.Random(7)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]
    item, other = words(40), words(40)
    edited = list(item)
    for at in range(3, 40, 9):
        edited[at] = "changed"
    rows = [(1, " ".join(words(80) + item + words(80))), (2, " ".join(words(30) + edited + words(9)).upper()), (3, " ".join(words(300))), (4, " ".join(item[:8] + words(90)))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, ""), (None, "a b c")], "item_id long, text string")
    found = leaked_passages(spark, docs_of([*rows, *enumerate(ODD_TEXTS, 100)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    first = next(r for r in found if r.doc_id == 1)
    assert (first.score, first.first_word, first.n_words) == (1.0, 80, 40)
    assert leaked_passages(spark, docs_of(rows), benchmark.limit(0)).count() == 0


def test_leaked_passages_with_many_edits(spark, docs_of):
    rng = random.Random(11)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]
    item = words(40)
    fifth = ["changed" if at % 5 == 4 else word for at, word in enumerate(item)]
    third = ["changed" if at % 3 == 2 else word for at, word in enumerate(item)]
    spread = [w for word in item[:39] for w in (word, "added")]
    half = ["changed" if at % 2 else word for at, word in enumerate(item)]
    rows = [(n, " ".join(words(50) + copy + words(50))) for n, copy in enumerate([fifth, third, spread, half])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in leaked_passages(spark, docs_of(rows), benchmark).collect()}
    # Matched words count 2, changed and added ones -1, of 80; ends don't cost.
    assert found == {0: (2 * 32 - 7) / 80, 1: (2 * 27 - 13) / 80, 2: (2 * 39 - 38) / 80}


def test_leaked_passages_equal_an_alignment_of_all_pairs(spark, docs_of):
    """Few different words, so that chance matches lie close to the limit."""
    rng = random.Random(3)
    words = lambda n: [f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(n)]
    items = [(i, words(rng.choice([1, 2, 3, 4, 9, 20, 45]))) for i in range(30)]

    def edit(item):
        out = []
        for word in item:
            out += rng.choice([[word]] * 5 + [[], ["new"], [word, "new"]])
        return out

    docs = [(i, words(rng.randrange(60)) + edit(rng.choice(items)[1]) + words(rng.randrange(60))) for i in range(120)]
    docs += [(None, items[8][1]), (2**60 + 1, items[9][1]), *((200 + i, item) for i, item in items)]

    def score(item, doc):
        row, best = [0] * (len(doc) + 1), 0
        for a in item:
            new = [0]
            for at, b in enumerate(doc):
                new.append(max(0, row[at] + (2 if a == b else -1), row[at + 1] - 1, new[at] - 1))
            row, best = new, max(best, *new)
        return best

    expected = {}
    for doc_id, doc in docs:
        for item_id, item in items:
            share = score(item, doc) / (2 * len(item)) if len(item) > 2 else float(item == doc)
            if share >= 0.5 and share * len(item) * 2 > (4 if len(item) > 2 else 0):
                expected[doc_id, item_id] = share
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = leaked_passages(spark, docs_of([(i, " ".join(doc)) for i, doc in docs]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected
    assert len(expected) > 80


def test_toxicity_folds_variants_and_spares_phrases(spark, docs_of):
    texts = ["what an idiot", "what an 1d10t", "what an іdіоt", "put it in the trash can", "a quiet day", *ODD_TEXTS]
    found = docs_of(list(enumerate(texts))).select("doc_id", toxicity_of(F.col("text"), {}).alias("score")).collect()
    scores = [r.score for r in sorted(found)]
    assert min(scores[:3]) >= 0.7 and max(scores[3:]) == 0.0


def test_toxic_words_are_learnt_from_labels(spark, docs_of):
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(i, plain() + (f" zorg{'abcdefgh'[i % 8]}x zorgul" if i % 5 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(spark, docs_of(rows), labels)
    assert lexicon and all("zorgui".startswith(word.strip()) for word in lexicon)
    assert learn_lexicon(spark, docs_of(rows), labels.limit(0)) == {}


def test_fixed_patterns_match_python(spark, docs_of):
    # Invented credentials.
    texts = ['Token = "abc123def" and password:x', "api_key: " + "0f" * 20, "AKIA" + "B7" * 9 + " AKIAX", "é secret=token=abcdefg", "deadbeef" * 4, *ODD_TEXTS]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = secrets.find_secrets(docs_of(list(enumerate(texts))), [0.0] * secrets.CODES**2).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert [(s.start, s.end) for s in row.assign] == [m.span() for m in assign.finditer(text) if len(m[2]) >= 6]
        assert [(s.start, s.end) for s in row.access] == [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        assert [(s.start, s.end) for s in row.hex] == [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_character_models_tell_random_strings(spark, docs_of):
    rng = random.Random(2)
    letters = string.ascii_letters + string.digits
    random_text = lambda: "".join(rng.choices(letters, k=24))  # invented secrets
    words = ["customer", "address", "number", "update", "invoice", "total", "report"]
    name = lambda: "_".join(rng.choices(words, k=4))
    samples = [(random_text(), True) for _ in range(300)] + [(name(), False) for _ in range(300)] + [(None, True)]
    model = secrets.train(spark, spark.createDataFrame(samples, "token string, random boolean"))
    tests = [random_text() for _ in range(50)] + [name() for _ in range(50)]
    found = secrets.find_secrets(docs_of([(i, f"see {t} there") for i, t in enumerate(tests)]), model).collect()
    assert [bool(r.random) for r in sorted(found, key=lambda r: r.doc_id)] == [True] * 50 + [False] * 50


def test_fingerprints_of_neighbours(spark, docs_of):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9))) for _ in range(n))
    rows = [(i * 3, text(200)) for i in range(30)] + list(enumerate(ODD_TEXTS, 1000)) + [(2000, None)]
    rows[5] = (15, rows[4][1])
    found = {r.doc_id: r for r in compare_neighbours(docs_of(rows)).collect()}
    assert len(found) == len(rows)
    for (i, own), (_, following) in zip(rows, rows[1:] + rows[:1]):
        own, following = own or "", following or ""
        half = len(own) // 2
        changed = own[: len(own) - half] + following[:half]
        assert found[i].edited == changed and found[i].n_chars == len(own)
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (own == changed) or len(own) > 40_000
    assert found[12].near_next == 1.0 and found[12].fingerprint == found[15].fingerprint
    assert all(0.3 < found[i * 3].near_edited < 0.8 and found[i * 3].near_next < 0.1 for i in range(20, 29))
    assert compare_neighbours(docs_of([])).count() == 0


def test_quality_on_held_out_rows(spark, docs_of):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(60))
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(60))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1)], "doc_id long, quality int")
    found = score_quality(spark, docs_of([*rows, *enumerate(ODD_TEXTS, 1000)]), labels, rounds=2).collect()
    assert len(found) == 400 + len(ODD_TEXTS)
    right = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found if 200 <= r.doc_id < 400]
    assert sum(right) >= 190
    assert {r.score for r in score_quality(spark, docs_of(rows[:3]), labels.limit(0)).collect()} == {0.5}
