import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import source_mixing as sm

SCHEMA = "doc_id long, source string, text string, size string"


def test_settling_keeps_both_totals():
    rng = random.Random(1)
    sizes, chances = [rng.randrange(1, 900) for _ in range(500)], [rng.random() for _ in range(500)]
    settled = sm.settle(sizes, chances, "seed")
    assert sum(0 < c < 1 for c in settled) <= 2
    assert sum(settled) == pytest.approx(sum(chances), abs=1e-4)
    assert sum(s * c for s, c in zip(sizes, settled)) == pytest.approx(sum(s * c for s, c in zip(sizes, chances)), rel=1e-6)
    mean = [sum(sm.settle(sizes[:4], [0.3, 0.5, 0.2, 0.8], str(i))[k] for i in range(4000)) / 4000 for k in range(4)]
    assert mean == pytest.approx([0.3, 0.5, 0.2, 0.8], abs=0.05)


def plain_targets(sizes, weights, most=3):
    """Shares by weight; what exceeds a limit is shared again among the rest."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[n] for n in full)
        rest = sum(weight[n] for n in names if n not in full)
        share = {n: most * sizes[n] if n in full else left * weight[n] / rest for n in names}
        over = {n for n in names if n not in full and share[n] >= most * sizes[n]}
        if not over:
            return share
        full |= over


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(sm, "BLOCK_ROWS", 64)  # several passes on small rows
    rng = random.Random(2)
    rows = [(i, rng.choice(["a"] * 6 + ["b", "é", "Z", None, "tiny"]), "w " * rng.randrange(1, 200), "x") for i in range(900)]
    rows = [r for r in rows if r[1] != "tiny"] + [(1001, "tiny", "one two", "x"), (1002, "a", None, None), (1003, "a", " \t", None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = sm.mix_plan(docs, (5, 2, 1)).collect()
    assert len(plan) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3 and (r.size or not r.copies)
    want = plain_targets(dict(sizes), (5, 2, 1))
    for r in plan:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, abs=5), source
    again = sm.mix_plan(docs.repartition(5), (5, 2, 1)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, plan))

    mixed = sm.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(sum(sizes.values()), abs=30)


def test_a_long_document_among_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(sm, "BLOCK_ROWS", 128)
    # Sizes of all orders and chances near a half, so that a landing can make up for the long document.
    rng = random.Random(3)
    rows = [(i * 100 + n, f"s{n}", 10_020 if i == 0 else int(5000 ** rng.random())) for n in range(12) for i in range(500)]
    plan = sm.planned_copies(spark.createDataFrame(rows, "key long, source string, size long"), (1, 3)).collect()
    miss = Counter()
    for r in plan:
        miss[r.source] += r.size * (r.copies - r.target / r.source_size)
    assert len(plan) == len(rows) and max(map(abs, miss.values())) <= 5, miss


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sm.mix_plan(none, (5, 2, 1)).count() == 0
    blank = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    assert [(r.size, r.target, r.copies) for r in sm.mix_plan(blank, (1,)).collect()] == [(0, 0.0, 0)]
    assert sm.mix(blank, (1,)).count() == 0
