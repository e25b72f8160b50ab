from fractions import Fraction

import numpy as np

from tallyhouse.llm import embedding_whitening as ew


def grid(v):
    return [int(np.floor(64 * c)) + 1_000_000 for c in v]


def test_matches_plain_covariance(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 100
    vectors = [*mixed.tolist(), *mixed[:50].tolist()]  # repeated vectors are fitted once
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5, []]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, whitened string")
    model = ew.fit(frame, "embedding", 4)

    fitted = sorted({tuple(grid(v)) for v in vectors})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    means = [Fraction(s, n) for s in sums]
    exact = [[float(sum((x[a] - means[a]) * (x[b] - means[b]) for x in fitted) / n) for b in range(6)] for a in range(6)]
    assert (model.rows, list(model.sums)) == (n, sums)
    values = np.linalg.eigvalsh(np.array(exact))[::-1]
    assert np.allclose(model.values, values[:4], rtol=1e-9)
    assert np.allclose(model.explained, values[:4] / np.trace(exact), rtol=1e-9)
    assert model.identity_error < 1e-9

    rows = {r.vec_id: r for r in ew.whiten(frame, "embedding", model).collect()}
    assert sorted(rows) == list(range(450))
    for i in (0, 7, 420):
        x = grid(vectors[i])
        assert int(rows[i].deviation) == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        expected = np.array([float(c - m) for c, m in zip(x, means)]) @ model.vectors / np.sqrt(model.values)
        assert np.allclose(rows[i].whitened, expected, atol=1e-9)
    firsts = {tuple(grid(vectors[i])): rows[i].whitened for i in rows}
    assert np.allclose(np.cov(np.array(list(firsts.values())).T, bias=True), np.eye(4), atol=1e-8)


def test_very_large_entries_stay_exact(spark):
    rows = [(1, [2.0**40, 1.0]), (2, [-(2.0**40), 3.0]), (3, [5.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = ew.fit(frame, "embedding", 2)
    fitted = [grid(v) for _, v in rows]
    sums = [sum(c) for c in zip(*fitted)]
    assert list(model.sums) == sums
    got = {r.vec_id: int(r.deviation) for r in ew.whiten(frame, "embedding", model).collect()}
    assert got == {i: sum((3 * c - s) ** 2 for c, s in zip(x, sums)) for (i, _), x in zip(rows, fitted)}


def test_nothing_to_fit_and_flat_directions(spark):
    schema = "vec_id long, embedding array<float>"
    assert ew.fit(spark.createDataFrame([], schema), "embedding", 3) is None
    assert ew.fit(spark.createDataFrame([(1, None), (2, [])], schema), "embedding", 3) is None
    one = spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)
    model = ew.fit(one, "embedding", 3)
    assert model.rows == 1 and len(model.values) == 0
    assert [(r.deviation, r.whitened) for r in ew.whiten(one, "embedding", model).collect()] == [(0, [])] * 3
    line = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(9)], schema)
    assert len(ew.fit(line, "embedding", 3).values) == 1
