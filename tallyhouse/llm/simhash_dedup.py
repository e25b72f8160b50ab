"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds 64 bits; each is the majority vote of that bit over the XXH64 hashes
of all word shingles. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a group is everything reachable over links.

The search is exact. A vantage point splits a set of fingerprints at a Hamming distance:
``d <= cut`` goes inside, ``d > cut`` outside. By the triangle inequality a linked pair on
two sides has its outer end at most ``max_bits`` beyond the cut, so copying that thin
shell inside brings every linked pair together on at least one side. The upper levels are
chosen on a bounded sample and deal the fingerprints out to shards; each shard then goes
on splitting by itself. The sample only decides how even the shards are.

Where fingerprints crowd around a common one no cut parts them. Such a crowd is grouped by
the values half-way between two near fingerprints instead, in time linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.common import stored
from tallyhouse.llm.components import connected_components

HASH_SEED = 42
SHARD_SIZE = 16_384  # fingerprints that one shard should hold
TREE_SAMPLE = 65_536  # fingerprints that the upper levels of the tree are chosen on
LEAF_SIZE = 192
ROWS_AT_ONCE = 512


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of UTF-8 text; zero for text without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z only, ASCII blanks only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(HASH_SEED)), dtype="<u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def best_cut(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.uint64, int, int] | None:
    """The vantage point and cut whose larger side is smallest, with that size."""
    best = None
    for vantage in rng.choice(points, size=3):
        upto = np.cumsum(np.bincount(distances(points, vantage), minlength=65 + max_bits))
        inside, outside = upto[max_bits:max_bits + 65], len(points) - upto[:65]
        larger = np.maximum(inside, outside)
        cut = int(np.argmin(larger))
        if best is None or larger[cut] < best[2]:
            best = (vantage, cut, int(larger[cut]))
    return best if best and best[2] < 0.9 * len(points) else None


def sides(points: np.ndarray, vantage: np.uint64, cut: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes inside (with the shell that reaches in) and outside of a cut."""
    d = distances(points, vantage)
    return np.flatnonzero(d <= cut + max_bits), np.flatnonzero(d > cut)


def plan_shards(sample: np.ndarray, total: int, max_bits: int) -> list[tuple | None]:
    """Upper levels as nodes ``(vantage, cut, inner, outer)``, ``()`` for a shard or None for a crowd."""
    rng, nodes = np.random.default_rng(7), []
    most = max(32, SHARD_SIZE * len(sample) / max(1, total))

    def grow(points: np.ndarray) -> int:
        nodes.append(())
        at = len(nodes) - 1
        if len(points) <= most:
            return at
        split = nodes[at] = best_cut(points, max_bits, rng)
        if split:
            inner, outer = sides(points, split[0], split[1], max_bits)
            nodes[at] = (split[0], split[1], grow(points[inner]), grow(points[outer]))
        return at

    grow(sample)
    return nodes


def deal(points: np.ndarray, nodes: list[tuple], max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the indexes of the points it must see."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        at, own = todo.pop()
        if not len(own):
            continue
        if not nodes[at]:
            yield at, own
            continue
        vantage, cut, inner, outer = nodes[at]
        near, far = sides(points[own], vantage, cut, max_bits)
        todo += [(inner, own[near]), (outer, own[far])]


def leaf_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked among ``points``: at most one per point."""
    label, rows = np.arange(len(points)), range(0, len(points), ROWS_AT_ONCE)
    while True:
        before = label.copy()
        for at in rows:
            near = np.bitwise_count(points[at:at + ROWS_AT_ONCE, None] ^ points[None, :]) <= max_bits
            if near.sum() > len(near):
                least = np.where(near, label[None, :], len(points)).min(axis=1)
                label[at:at + ROWS_AT_ONCE] = np.minimum(label[at:at + ROWS_AT_ONCE], least)
        label = label[label]
        if (label == before).all():
            own = np.flatnonzero(label != np.arange(len(points)))
            return own, label[own]


def shard_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one shard, by splitting on until the sets are small."""
    rng, todo, found = np.random.default_rng(11), [points], []
    while todo:
        own = todo.pop()
        split = best_cut(own, max_bits, rng) if len(own) > LEAF_SIZE else None
        if split:
            inner, outer = sides(own, split[0], split[1], max_bits)
            todo += [own[inner], own[outer]]
        elif len(own) > 1:
            a, b = leaf_links(own, max_bits)
            if len(a):
                found.append((own[a], own[b]))
    if not found:
        return points[:0], points[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def crowd_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` spanning all near pairs of ``prints(fingerprint)``, without comparing pairs.

    Between two near fingerprints lies a value that differs from one in at most half of
    ``max_bits`` bits, rounded down, and from the other in at most the rest. So each
    fingerprint is listed under all values that near, and every value links what it lists:
    never more than there are such changes of one value.
    """
    def change(bits: tuple[int, ...]) -> Column:
        mask = sum(1 << b for b in bits)
        return F.struct(F.lit(mask - (mask >> 63 << 64)).cast("long").alias("mask"), F.lit(len(bits) <= max_bits // 2).alias("near"))

    changes = [change(bits) for size in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), size)]
    listed = prints.select("fingerprint", F.explode(F.array(*changes)).alias("change")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change.mask")).alias("value"), "change.near")
    shared = listed.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all"))
    return shared.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(fingerprint)``, each once, to links ``(a, b)`` spanning all near pairs."""
    total = prints.count()
    share = min(1.0, TREE_SAMPLE / max(1, total))
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sample = np.array([r[0] for r in chosen.limit(2 * TREE_SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    nodes = plan_shards(np.sort(sample), total, max_bits)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            for shard, own in deal(points.view(np.uint64), nodes, max_bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": points[own]})

    def within(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = shard_links(shard["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.mapInPandas(to_shards, "shard int, fingerprint long")
    crowds = [shard for shard, node in enumerate(nodes) if node is None]
    if not crowds:
        return dealt.groupBy("shard").applyInPandas(within, "a long, b long")
    dealt, crowded = stored(dealt, "print-shards"), F.col("shard").isin(crowds)
    apart = dealt.where(~crowded).groupBy("shard").applyInPandas(within, "a long, b long")
    return apart.union(crowd_links(dealt.where(crowded).select("fingerprint"), max_bits))


def group_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(fingerprint, first)`` to ``(fingerprint, component)``.

    ``first`` is anything ordered that stands for the fingerprint's documents;
    ``component`` is the smallest one in the group.
    """
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    groups = roots.join(least, "root").select(F.col("node").alias("fingerprint"), "least")
    return stored(prints.join(groups, "fingerprint", "left")
                  .select("fingerprint", F.coalesce("least", "first").alias("component")), "print-groups")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hex digits; ``component_id`` the smallest ``doc_id`` of the
    group. NULL, empty and blank texts have fingerprint zero and so form one group.
    Repeated rows stay, each with its group. Rows without ``doc_id`` take part in links;
    their group's id is NULL only when no member has one. Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "simhash")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "print-firsts")
    groups = group_fingerprints(firsts, max_bits)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, with the columns of ``docs``.

    It is the one with the smallest ``doc_id``; rows without an id come last, and of
    repeated rows one stays.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("body"))
    prints = stored(rows.select("id", "body", F.col("row.doc_id").isNull().alias("unnamed"),
                                fingerprint_column(F.col("row.text"), shingle).alias("fingerprint")), "simhash")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(F.struct("unnamed", "id", "body")).alias("first")), "print-firsts")
    keepers = group_fingerprints(firsts, max_bits).select("component.id", "component.body").distinct()
    repeats = Window.partitionBy("id", "body").orderBy("id")
    return (rows.join(keepers, ["id", "body"], "left_semi").withColumn("repeat", F.row_number().over(repeats))
            .where("repeat = 1").select("row.*"))
