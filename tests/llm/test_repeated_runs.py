import hashlib
import random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm import repeated_runs as rr


def plain_runs(words, repeats=4, shortest=6):
    """Every period tried at every place."""
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                smallest.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in smallest.items()
                  if not any(words[s:e - d] == words[s + d:e] for d in range(1, p)))


def test_matches_plain_search():
    rng = random.Random(2)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(70):
            words += [b"%d" % rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 7)
        assert rr.repeated_runs(words, 4, 6) == plain_runs(words), words


@pytest.mark.parametrize("period", [1, 7, 700, 12_000])
def test_long_runs(period):
    rng = random.Random(period)
    words = [b"start", *([b"w%d" % rng.randrange(10**6) for _ in range(period)] * (50_000 // period)), b"end"]
    assert rr.repeated_runs(words, 4, 6) == [(1, 50_000 // period * period, period)]


def test_collapsed_texts(spark):
    texts = {1: "a\tb " * 5 + "c", 2: None, 3: "", 4: " \n", 5: "x x x x x", 6: "x x x x x x", 7: "é " * 6 + "a b a b a b a b"}
    frame = spark.createDataFrame([*((i, t, 0) for i, t in texts.items()), (5, texts[5], 0)], "doc_id long, text string, runs int")
    rows = rr.collapse_runs(frame).collect()
    assert len(rows) == 8 and rows[0].asDict().keys() == {"doc_id", "text", "runs", "collapsed"}
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows}
    assert got == {1: ([(0, 10, 2)], "a b c"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "x x x x x"),
                   6: ([], "x x x x x x"), 7: ([(0, 6, 1), (6, 8, 2)], "é a b")}
    assert rr.collapse_runs(frame.limit(0)).count() == 0


def test_digests(spark):
    frame = spark.createDataFrame([(1, "s a a a a a a " + "b c " * 6), (2, "a b")], "doc_id long, text string")
    rows = {r.doc_id: r for r in jobs.run_digests(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1][1:] == (2, 7, 12, 2, 6000, digest("1,6,1\n7,12,2\n"), digest("s a b c"))
    assert rows[2][1:] == (0, None, None, None, None, digest(""), digest("a b"))
