import random

import numpy as np

from tallyhouse.llm import quality_classifier as qc


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    rows = rng.random((4000, len(qc.STATISTICS)))
    labels = ((rows[:, 2] > 0.5) ^ (rows[:, 5] > 0.3)).astype(float)
    score = qc.fit(rows[:3000], labels[:3000]).score(rows[3000:])
    assert ((score >= 0.5) == labels[3000:]).mean() > 0.95
    assert 0 <= score.min() <= score.max() <= 1


def test_one_label_or_none():
    rows = np.zeros((5, len(qc.STATISTICS)))
    assert (qc.fit(rows, np.ones(5)).score(rows) > 0.99).all()
    assert (qc.fit(rows[:0], np.ones(0)).score(rows) == 0.5).all()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice(["tree", "of", "House", "walk,", "été.", "the"]) + "a" * rng.randrange(4) for _ in range(n))
    good = [(i, words(60), 1) for i in range(300)]
    bad = [(i, words(60).upper().replace(" ", "!! "), 0) for i in range(300, 500)]
    rows = good + bad
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (0, None), (1, 1), (9999, 0)], "doc_id long, label int")
    model = qc.train(docs, labels)
    got = {r.doc_id: r.score for r in qc.with_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0]) > 0.97
    again = qc.train(docs.repartition(7), labels.repartition(3))
    assert (again.value == model.value).all()

    odd = spark.createDataFrame([(1, None), (1, ""), (None, " \n"), (2, "word " * 200_000)], "doc_id long, text string")
    scores = [r.score for r in qc.with_quality(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert qc.with_quality(odd.limit(0), qc.train(odd.limit(0), labels)).count() == 0
