import numpy as np

from tallyhouse.llm import embedding_dedup as ed
from tests.llm.test_simhash_dedup import plain_union


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_ROWS", 50)  # several shards per label
    monkeypatch.setattr(ed, "LEAF_ROWS", 4)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 8))
    near = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 8)) * rng.choice([0.02, 0.15, 0.3], size=(300, 1))
    vectors = [*near.tolist(), *near[:30].tolist(), (near[0] * 5).tolist()]
    rows = [(i, v, int(i % 7 > 1)) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1),
             (904, near[0].tolist(), None), (905, [1.0, 2.0], 1), (906, [], 1), (907, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in ed.link_vectors(frame, 0.93).collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:331]}
    label = {i: y for i, _, y in rows}
    pairs = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.93]
    groups = plain_union(pairs, [r[0] for r in rows])
    assert len(pairs) > 500
    for i, *_ in rows:
        assert got[i] == (sum(i in p for p in pairs), groups[i]), i


def test_shards_far_apart(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_ROWS", 150)  # four shards, each larger than a leaf
    axes = np.eye(450)
    vectors = [*axes, axes[3] + axes[4] / 10]
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in ed.link_vectors(frame, 0.93).collect()}
    assert got == {i: (int(i in (3, 450)), 3 if i == 450 else i) for i in range(451)}


def test_clustered_vectors_are_sent_to_few_shards(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_ROWS", 50)
    rng = np.random.default_rng(2)
    sent = {}
    for clusters in (20, 80):  # as many more vectors as clusters
        points = np.repeat(rng.normal(size=(clusters, 32)), 50, axis=0) + rng.normal(size=(clusters * 50, 32)) * 0.02
        rows = [(i, v.tolist(), 1, 32, clusters) for i, v in enumerate(points)]
        frame = spark.createDataFrame(rows, "vec long, vector array<double>, label int, length int, shards int")
        at = ed.shards_reached(ed.cells_of(frame), 0.93, *(frame[c] for c in ("label", "vector", "shards", "vec")))
        sent[clusters] = sum(len(r.at.others) for r in frame.select(at.alias("at")).collect()) / len(rows)
    assert sent[80] < 1.5 * sent[20] < 0.2 * 80


def test_empty_table(spark):
    assert ed.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).count() == 0
