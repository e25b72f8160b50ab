import random

import numpy as np
import xxhash

from tallyhouse.llm import simhash_dedup as sd
from tallyhouse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))




def test_shards_find_every_near_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = base[:600] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    points = np.unique(np.concatenate([base, near, base[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))]))
    nodes = sd.plan_shards(points, len(points) * 40, 2)  # as if the sample stood for far more
    assert len(nodes) > 5
    links = [(a, b) for _, own in sd.deal(points, nodes, 2) for a, b in zip(*sd.shard_links(points[own], 2))]
    close = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    want = plain_union([(points[a], points[b]) for a, b in close], points)
    assert plain_union(links, points) == want


def test_crowds_are_grouped_without_comparing_pairs(spark):
    rng = np.random.default_rng(4)
    flips = (np.uint64(1) << rng.integers(0, 64, (100_000, 4)).astype(np.uint64))
    points = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(2**63 + 12345)).view(np.int64)
    assert None in sd.plan_shards(points.view(np.uint64)[:60_000], len(points), 2)
    frame = spark.createDataFrame([(int(p),) for p in points], "fingerprint long")
    assert connected_components(sd.near_links(frame, 2)).groupBy("root").count().count() == 1

    some = points[rng.choice(len(points), 400, replace=False)]
    few = spark.createDataFrame([(int(p),) for p in some], "fingerprint long")
    for max_bits in (1, 2, 3):
        links = [tuple(r) for r in sd.crowd_links(few, max_bits).collect()]
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in links)
        near = [(a, b) for a in some.tolist() for b in some.tolist() if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
        assert plain_union(links, some) == plain_union(near, some)


def plain_union(pairs, ids):
    parent = {int(i): int(i) for i in ids}

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        a, b = sorted((top(int(a)), top(int(b))))
        parent[b] = a
    return {i: top(i) for i in parent}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, j) for j in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in rows}
    assert len(rows) == len(roots) == 60 + 30 + 2
    want = plain_union(links, {i for p in links for i in p})
    assert len({(roots[i], want[i]) for i in roots}) == 3
    assert connected_components(spark.createDataFrame([(5, 5)], "a long, b long")).count() == 0


def test_groups_match_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "Of", "thén", "ÉA", "x", "ing", "a b"]) + str(rng.randrange(40))
    texts = [" ".join(word() for _ in range(rng.choice([1, 2, 5, 80]))) for _ in range(60)]
    texts += [t + " End" for t in texts[:20]] + texts[:5] + ["", None, " \t\n", "A b", "a  B", "long " * 30_000]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(3, texts[3], "en", "s", 1)]
    got = sd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {(r.doc_id, r.fingerprint) for r in got} == {(i, f"{p:016x}") for i, p in prints.items()}
    assert len(got) == len(rows)
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = plain_union(pairs, prints)
    assert {r.doc_id: r.component_id for r in got} == want

    docs = spark.createDataFrame(rows + [(None, "alone and without an id", None, None, None)], SCHEMA)
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted([*set(want.values()), None], key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sd.near_duplicate_groups(none).count() == 0
    assert sd.drop_near_duplicates(none).count() == 0
