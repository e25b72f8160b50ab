import random
import re

import pytest

from tallyhouse.llm import decontamination as dc

DOCS = "doc_id long, text string, n_hit string"
ITEMS = "item_id long, text string"


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_marks(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for at in range(max(1, len(own) - window + 1)) if own else ():
            phrase = own[at:at + window]
            for i in range(len(words) - len(phrase) + 1):
                if words[i:i + len(phrase)] == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_marks_match_brute_force(spark, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)  # -1: as for a very large benchmark
    try:
        check_marks(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def check_marks(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "And", "ÉTÉ", "été", "a1", "x"] + [f"w{i}" for i in range(30)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)]
    items += [(20, ""), (21, None), (22, "the"), (23, items[4][1]), (4, items[4][1]), (24, "word " * 12)]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(0, 30)) for _ in range(3)]
        if i % 2:
            own = items[rng.randrange(12)][1].split()
            parts.insert(1, " ".join(own[rng.randrange(3):]).upper().replace("É", "é"))
            parts.insert(2, rng.choice(items)[1] or "")
        docs.append((i, " . ".join(parts), "kept?"))
    docs += [(61, None, None), (62, "", None), (5, docs[6][1], None), (5, docs[5][1], None), (None, docs[7][1], None),
             (None, docs[9][1], None), (63, "WORD word " * 40 + "the", None), (64, "x" * 200_000, None)]
    got = dc.mark_benchmark_words(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert got.columns == ["doc_id", "text", "n_words", "n_hit", "item_ids"]
    key = lambda r: (str(r[0]), str(r[1]))
    want = [(i, t, *plain_marks(t, items)) for i, t, _ in docs]
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_documents_stay_as_they_are(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        check_clean_documents(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def check_clean_documents(spark):
    phrase = " ".join(f"q{i}" for i in range(10))
    rows = [(1, f"some words {phrase} more", "a"), (2, phrase.rsplit(" ", 1)[0], "b"), (3, None, None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = dc.drop_contaminated(docs, spark.createDataFrame([(1, phrase)], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "a b", "x")], DOCS)
    assert dc.mark_benchmark_words(docs, spark.createDataFrame([(1, "a")], ITEMS)).count() == 0
    assert [(r.n_words, r.n_hit, r.item_ids) for r in dc.mark_benchmark_words(one, items).collect()] == [(2, 0, [])]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x x blue green", None), (2, "blue red", None), (3, "red a b c d e blue", None), (4, None, None)], DOCS)
    queries = spark.createDataFrame([(1, "Red blue red"), (2, "green"), (3, ""), (4, "absent red")], "query_id long, text string")
    rows = {tuple(r) for r in dc.proximity_matches(docs, queries, 4).collect()}
    assert rows == {(1, 1, 0), (1, 2, 0), (2, 1, 4)}
