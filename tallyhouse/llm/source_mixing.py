"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. A document's expected number of copies is its
source's target divided by the source's size: the whole part is taken for certain, the
rest is an inclusion probability. The cube method settles these probabilities to 0 or 1
along directions that change neither the number of documents nor the number of words
taken, so a source ends near its target and not just close to it on average.

Blocks of documents are settled side by side. Each leaves at most two open documents and
keeps back its longest and a few others of all sizes. These meet in the next pass, until one block per
source is left. What that leaves is the landing problem, decided by the smallest error in
words; as every pass keeps documents back, a long one can be made up for in any source.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import blank_word_count, stored, with_running_total

BLOCK_ROWS = 8192
LANDING_ROWS = 14  # documents kept back for the landing
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float = 3) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``: its share of all words by weight.

    ``weights`` repeat over the sources in code-point order, NULL last. No target exceeds
    ``most_copies`` times its source; what is cut off is shared among the others.
    """
    ranked = with_running_total(sizes, [F.col("source").asc_nulls_last()], F.lit(1), "place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    limit = F.col("source_size") * float(most_copies)
    rows = stored(ranked.select("source", "source_size", cycle[(F.col("place") % len(weights)).cast("int")].alias("weight"), limit.alias("most")), "source-weights")
    words = float(rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # ``level`` only rises, so a source at its limit stays there
        at_limit = F.col("most") <= F.col("weight") * level
        n, taken, weight = rows.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("most"))), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if n == full or not weight:
            break
        level, full = (words - (taken or 0.0)) / weight, n
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def settle(sizes: Sequence[float], chances: Sequence[float], seed: str) -> list[float]:
    """Chances moved to 0 or 1; at most two stay between.

    The sums of chances and of chance times size stay as they are.
    """
    rng, chance, held = random.Random(seed), list(chances), []
    for new in range(len(chance)):
        held.append(new)
        while len(held) == 3 or len(held) == 2 and sizes[held[0]] == sizes[held[1]]:
            if len(held) == 3:
                a, b, c = (sizes[i] for i in held)
                step = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            else:
                step = (1.0, -1.0)
            up = min((1 - chance[i]) / s if s > 0 else -chance[i] / s for i, s in zip(held, step) if s)
            down = min(chance[i] / s if s > 0 else (chance[i] - 1) / s for i, s in zip(held, step) if s)
            move = up if rng.random() * (up + down) < down else -down
            for i, s in zip(held, step):
                chance[i] = min(1.0, max(0.0, chance[i] + move * s))
                if chance[i] < NEAR or chance[i] > 1 - NEAR:
                    chance[i] = round(chance[i])
            held = [i for i in held if 0 < chance[i] < 1]
    return chance


def land(sizes: Sequence[float], chances: Sequence[float]) -> Sequence[float]:
    """The open chances decided so that the fewest words are gained or lost."""
    opened = [i for i, c in enumerate(chances) if 0 < c < 1]
    own, expected = np.array([sizes[i] for i in opened]), np.array([chances[i] for i in opened])
    picks = np.arange(2 ** len(opened))[:, None] >> np.arange(len(opened)) & 1
    words, count = np.abs((picks - expected) @ own), np.abs((picks - expected).sum(axis=1))
    for i, pick in zip(opened, picks[np.lexsort((count, words.round(6)))[0]]):
        chances[i] = float(pick)
    return chances


def landing_places(sizes: np.ndarray) -> np.ndarray:
    """Places of the documents kept back, in descending ``sizes``.

    They go down from half the largest size in even ratios, so that their sums can make up
    for a long document as well as for a few words.
    """
    count = min(LANDING_ROWS, len(sizes))
    rungs, step = np.geomspace(max(sizes[0] / 2, 1), max(sizes[-1], 1), count), np.arange(count)
    places = np.maximum.accumulate(np.searchsorted(-sizes, -rungs) - step) + step
    return np.minimum(places, len(sizes) - count + step)


def settler(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Settles one block of documents; ``last``: and lands those left open."""
    def settle_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=False, ignore_index=True)
        sizes, chances = rows["size"].to_numpy(dtype=float), rows["chance"].to_numpy(dtype=float, copy=True)
        seed, moved = f"{len(rows)} {sizes.sum():.0f} {rows['key'].iloc[0]}", np.ones(len(rows), dtype=bool)
        moved[landing_places(sizes)] = False
        if not last:
            moved[:LANDING_ROWS] = False  # so the last pass has the longest of the source
        chances[moved] = settle(sizes[moved].tolist(), chances[moved].tolist(), seed)
        return rows.assign(chance=np.array(land(sizes, chances) if last else chances, dtype=float))

    return settle_block


def sampled(docs: DataFrame) -> DataFrame:
    """``docs(key, source, size, chance)`` with every chance settled to 0 or 1."""
    most = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    left, done = docs, []
    while True:
        blocks = math.ceil(most / BLOCK_ROWS) or 1

        block = F.pmod(F.xxhash64("key", "size"), F.lit(blocks)).alias("block")
        passed = left.select("*", block).groupBy("source", "block").applyInPandas(settler(blocks == 1), left.select("*", block).schema).drop("block")
        passed = stored(passed, "settled")
        if blocks == 1:
            return reduce(DataFrame.union, [*done, passed])
        done.append(passed.where("chance in (0, 1)"))
        left, most = passed.where("chance not in (0, 1)"), (2 * LANDING_ROWS + 2) * blocks


def planned_copies(sized: DataFrame, weights: Sequence[float], most_copies: float = 3) -> DataFrame:
    """``sized(key, source, size)`` with ``source_size``, ``target`` and ``copies``.

    ``key`` is a long that tells documents apart; rows with equal keys are settled alike
    to different documents. Documents without words are never taken.
    """
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stored(source_targets(totals, weights, most_copies), "source-targets")
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("size") > 0, F.col("target") / F.nullif("source_size", F.lit(0))).otherwise(0.0)
    rows = stored(rows.withColumn("rate", rate).withColumns({"whole": F.floor("rate"), "chance": F.col("rate") - F.floor("rate")}), "rates")
    open_rows = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
    picked = sampled(rows.where(open_rows).drop("rate"))
    sure = rows.where(~open_rows).withColumn("chance", F.round("chance")).drop("rate")
    return picked.union(sure).select("key", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def sizes_by_source(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("key"), "source", blank_word_count(F.col("text")).alias("size"))


def mix_plan(docs: DataFrame, weights: Sequence[float], most_copies: float = 3) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words between ASCII blanks, 0 for NULL and empty texts, which are
    never taken. A NULL source is a source of its own, last in order. Rows with equal or
    NULL ids are decided one by one. The same table always gives the same plan.
    """
    plan = planned_copies(stored(sizes_by_source(docs), "document-sizes"), weights, most_copies)
    return plan.withColumnRenamed("key", "doc_id")


def mix(docs: DataFrame, weights: Sequence[float], most_copies: float = 3) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the plan takes it."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("doc_id", "source", "text").alias("key"))
    sized = stored(rows.select("key", "row.source", blank_word_count(F.col("row.text")).alias("size")), "document-sizes")
    plan = planned_copies(sized, weights, most_copies).groupBy("key").agg(F.array_sort(F.collect_list("copies")).alias("copies"))
    repeat = F.row_number().over(Window.partitionBy("key").orderBy("key"))  # repeated rows get one entry of the plan each
    planned = rows.join(plan, "key").withColumn("copies", F.element_at("copies", repeat)).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
