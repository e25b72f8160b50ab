"""Near-duplicate vectors by dual traversal of cover trees.

Equal vectors are folded into one representative with a count. The top level of a large
label's tree are cells around centers drawn from its vectors, each with the radius that
covers it, dealt into shards of bounded size. Pairs of shards are searched in a task of
their own, and a vector is sent only to shards of cells whose radius and the threshold
reach it. There each side is a cover tree: a node is a vector with a radius that covers its
descendants, and radii at least halve from level to level. Two nodes whose distance exceeds
both radii and the threshold cannot hold a close pair, so neither do their subtrees. What
is left is compared by cosine in double precision. The draw of centers only decides how
much is sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored
from tallyhouse.llm.components import connected_components

SHARD_ROWS = 2048  # two shards full of near copies still give pairs that fit in memory
MOST_CENTERS = 2048  # of all labels together; every task holds them
DRAWN_PER_CENTER = 8  # so that hardly any cluster as large as a shard is missed
LEAF_ROWS = 64
ROWS_AT_ONCE = 1024
SLACK = 1e-6  # added to distances before pruning, far above rounding errors


@dataclass
class Node:
    """Rows of a vector table near ``center``, none farther away than ``radius``."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    parts: list[Node] = field(default_factory=list)


@dataclass
class Cells:
    """The top level of a label's tree; cell ``i`` has the shards from ``first[i]`` to ``first[i + 1]``."""

    centers: np.ndarray
    radius: np.ndarray | None = None
    first: np.ndarray | None = None


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover_tree(units: np.ndarray, rows: np.ndarray, center: np.ndarray) -> Node:
    """Splits rows among centers that lie more than half the node's radius apart."""
    distance = apart(units[rows], center[None])[:, 0]
    node = Node(rows, center, float(distance.max()))
    if len(rows) <= LEAF_ROWS or node.radius < SLACK:
        return node
    left, reach = rows[np.argsort(distance, kind="stable")], node.radius / 2
    while len(left):
        near = apart(units[left], units[left[:1]])[:, 0] <= reach
        near[0] = True
        node.parts.append(cover_tree(units, left[near], units[left[0]]))
        left = left[~near]
    return node


def close_pairs(a: np.ndarray, b: np.ndarray, least: float, same: bool):
    """Blocks ``(rows of a, rows of b)`` of all pairs with a cosine of at least ``least``."""
    bound = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    first = cover_tree(a, np.arange(len(a)), a[0])
    todo = [(first, first if same else cover_tree(b, np.arange(len(b)), b[0]))]
    while todo:
        x, y = todo.pop()
        if not x.parts and not y.parts:
            for at in range(0, len(x.rows), ROWS_AT_ONCE):
                own = x.rows[at:at + ROWS_AT_ONCE]
                i, j = np.nonzero(a[own] @ b[y.rows].T >= least)
                yield own[i], y.rows[j]
            continue
        xs, ys = x.parts or [x], y.parts or [y]
        reach = np.array([p.radius for p in ys]) + bound
        centers = np.stack([p.center for p in ys])
        for at in range(0, len(xs), ROWS_AT_ONCE):
            part = xs[at:at + ROWS_AT_ONCE]
            gaps = apart(np.stack([p.center for p in part]), centers) - np.array([p.radius for p in part])[:, None]
            todo += [(part[i], ys[j]) for i, j in np.argwhere(gaps <= reach)]


def search(shards: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one shard with itself or with another one, summed up per vector.

    Per vector with a link: ``linked``, the vectors that its partners stand for, and
    ``root``, a vector it is connected with.
    """
    units = unit_rows(shards["vector"])
    sides = [np.flatnonzero(shards["side"].to_numpy() == s) for s in (0, 1)]
    same = shards["a"].iloc[0] == shards["b"].iloc[0]
    linked, root = np.zeros(len(shards), dtype=np.int64), np.arange(len(shards))
    if len(sides[0]) and (same or len(sides[1])):
        copies, own, other = shards["copies"].to_numpy(), sides[0], sides[0 if same else 1]
        nothing = own[:0]  # shards that lie far apart have no blocks to compare
        found = [(nothing, nothing), *((own[i], other[j]) for i, j in close_pairs(units[own], units[other], least, same))]
        i, j = (np.concatenate(x) for x in zip(*found))
        i, j = i[i != j], j[i != j]
        np.add.at(linked, i, copies[j])
        if not same:
            np.add.at(linked, j, copies[i])
        while True:
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
            if (root == before).all():
                break
    ids, any_link = shards["vec"].to_numpy(), linked > 0
    return pd.DataFrame({"vec": ids[any_link], "linked": linked[any_link], "root": ids[root[any_link]]})


def spread_out(units: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those before it."""
    chosen, gaps = [0], apart(units, units[:1])[:, 0]
    while len(chosen) < count and gaps.max() > SLACK:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, apart(units, units[chosen[-1:]])[:, 0])
    return units[chosen]


def center_distances(cells: dict[tuple, Cells], label: pd.Series, vectors: pd.Series) -> Iterator[tuple[Cells, np.ndarray, np.ndarray]]:
    """``(cells, rows, distances to their centers)`` of all vectors whose label has cells."""
    for key, rows in pd.Series(range(len(label))).groupby([label.to_numpy(), vectors.str.len().to_numpy()]):
        for at in range(0, len(rows) if key in cells else 0, ROWS_AT_ONCE):
            own = rows.to_numpy()[at:at + ROWS_AT_ONCE]
            yield cells[key], own, apart(unit_rows(vectors.iloc[own]), cells[key].centers)


def cells_of(vectors: DataFrame) -> dict[tuple, Cells]:
    """Cells of the labels that need several shards, by label and vector length.

    A label has about one center per shard, fewer when all labels together would have more
    than ``MOST_CENTERS``. They are chosen far apart among several times as many vectors
    drawn at random; a label of which none is drawn has no cells.
    """
    large = vectors.where("shards > 1")
    wanted = large.select("label", "length", "shards").distinct().agg(F.sum("shards")).first()[0] or 0
    if not wanted:
        return {}
    share = DRAWN_PER_CENTER * min(1.0, MOST_CENTERS / wanted) / SHARD_ROWS
    drawn = stored(large.where(F.rand(5) < share).select("label", "length", "vector"), "centers").toPandas()
    cells = {key: Cells(spread_out(unit_rows(own["vector"]), math.ceil(len(own) / DRAWN_PER_CENTER)))
             for key, own in drawn.groupby(["label", "length"])}

    # Of equally near cells, rounding may choose another one when vectors are dealt out: all count.
    @F.pandas_udf("array<struct<cell:int,gap:double>>")
    def nearest(label: pd.Series, vector: pd.Series) -> pd.Series:
        found = [[] for _ in label]
        for _, rows, gaps in center_distances(cells, label, vector):
            for i, cell in np.argwhere(gaps <= gaps.min(axis=1)[:, None] + SLACK):
                found[rows[i]].append({"cell": cell, "gap": gaps[i, cell]})
        return pd.Series(found, dtype=object)

    placed = large.select("label", "length", F.explode(nearest("label", "vector")).alias("at"))
    sizes = placed.groupBy("label", "length", "at.cell").agg(F.max("at.gap").alias("radius"), F.count(F.lit(1)).alias("size"))
    for key, own in stored(sizes, "cell-sizes").toPandas().groupby(["label", "length"]):
        count = len(cells[key].centers)
        size = own.set_index("cell")["size"].reindex(range(count), fill_value=0).to_numpy()
        cells[key].radius = own.set_index("cell")["radius"].reindex(range(count), fill_value=0.0).to_numpy()
        cells[key].first = np.concatenate([[0], np.cumsum(-(-size // SHARD_ROWS))])
    return cells


def shards_reached(cells: dict[tuple, Cells], least: float, label: Column, vector: Column, shards: Column, draw: Column) -> Column:
    """A vector's own shard and ``others``, the shards (its own too) that may hold a partner."""
    bound = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK

    @F.pandas_udf("struct<own:int,others:array<int>>")
    def reached(label: pd.Series, vector: pd.Series, shards: pd.Series, draw: pd.Series) -> pd.DataFrame:
        own, others = (draw % shards).to_numpy().copy(), [range(n) for n in shards]
        for known, rows, gaps in center_distances(cells, label, vector):
            start, size = known.first[:-1], np.diff(known.first)
            home = gaps.argmin(axis=1)
            own[rows] = start[home] + draw.to_numpy()[rows] % size[home]
            for row, near in zip(rows, gaps <= known.radius + bound):
                others[row] = np.flatnonzero(np.repeat(near, size))
        return pd.DataFrame({"own": own, "others": [list(o) for o in others]})

    return reached(label, vector, shards, draw)


def link_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """``vectors(vec_id, embedding, label)`` to ``vec_id, n_links, component_id``.

    Vectors of equal label are linked when their cosine is at least ``least``. ``n_links``
    counts a vector's links to others, ``component_id`` is the smallest id reachable over
    links. NULL labels, NULL, empty or zero vectors and those with NULL or non-finite
    components link with nothing, nor do vectors of different length. Repeated rows are
    vectors of their own with the same id.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "label", F.when(usable, numbers).alias("vector")), "vectors")
    key = ["label", "vector"]
    folded = rows.where("vector is not null").groupBy(*key).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    folded = stored(folded.select("*", F.monotonically_increasing_id().alias("vec"), F.size("vector").alias("length")), "folded-vectors")

    sizes = folded.groupBy("label", "length").count().select(
        "label", "length", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("shards"))
    sized = folded.join(stored(sizes, "label-sizes"), ["label", "length"])
    draw = F.pmod(F.xxhash64("vec"), F.lit(1 << 31))
    at = shards_reached(cells_of(sized), least, F.col("label"), F.col("vector"), F.col("shards"), draw)
    dealt = sized.withColumn("at", at).select("label", "length", "vec", "vector", "copies", "at.own", F.explode("at.others").alias("other"))
    paired = dealt.select(
        "label", "length", "vec", "vector", "copies", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    links = stored(paired.groupBy("label", "length", "a", "b").applyInPandas(
        lambda shards: search(shards, least), "vec long, linked long, root long"), "vector-links")

    roots = connected_components(links.select(F.col("vec").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec")
    least_id = folded.join(roots, "vec").groupBy("root").agg(F.min("first").alias("least"))
    groups = roots.join(least_id, "root").select("vec", "least")
    counts = links.groupBy("vec").agg(F.sum("linked").alias("linked"))
    known = stored(folded.join(groups, "vec", "left").join(counts, "vec", "left").select(
        *(F.col(c).alias(f"of_{c}") for c in key), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("least", "first").alias("component_id")), "vector-groups")
    same = (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    return rows.join(known, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
