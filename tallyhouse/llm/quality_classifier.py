"""A text-quality score from histogram gradient-boosted trees.

Each text is reduced to statistics of its characters, words and lines. The trees are grown
on a bounded sample of labelled texts, over histograms of binned statistics, and flattened
into arrays. Scoring a batch of documents is then a few numpy gathers per tree level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import first_rows

SAMPLE_ROWS = 20_000  # labelled texts that a model is fitted on at most
BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.2
LEAST_WEIGHT = 3.0

STATISTICS = ["log_words", "mean_word", "upper", "digit", "punctuation", "stops", "beyond_ascii", "words_per_line",
              "distinct_words", "distinct_lines", "commonest_word", "commonest_line", "longest_word", "capital_starts"]

KINDS = np.zeros(256, dtype=np.int8)  # of bytes: 0 other, 1 upper, 2 digit, 3 punctuation, 4 full stop or comma, 5 beyond ASCII
KINDS[ord("A"):ord("Z") + 1] = 1
KINDS[ord("0"):ord("9") + 1] = 2
KINDS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 3
KINDS[[ord("."), ord(",")]] = 4
KINDS[128:] = 5


def statistics(text: bytes | None) -> list[float]:
    """The values named by ``STATISTICS`` for UTF-8 text; zeros when it has no words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    of_byte = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    upper, digit, marks, stops, beyond = np.bincount(KINDS, weights=of_byte, minlength=6)[1:] / len(text)
    lines = [line for line in text.split(b"\n") if line]
    uses, n = Counter(words), len(words)
    by_line = Counter(lines)
    repeated = max((len(line) * k for line, k in by_line.items() if k > 1), default=0)
    capitals = sum(k for word, k in uses.items() if word[:1].isupper())
    return [np.log1p(n), sum(map(len, words)) / n, upper, digit, marks, stops, beyond, n / len(lines), len(uses) / n,
            len(by_line) / len(lines), max(uses.values()) / n, repeated / len(text), np.log1p(max(map(len, uses))), capitals / n]


@dataclass
class Trees:
    """Complete binary trees as arrays: node ``i`` has the children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees that predict the 0/1 ``labels``; without both labels, their share alone."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)])
    total = np.full(len(rows), base)
    features, thresholds, values = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            cut = np.full(count, BINS)
            for f, own in enumerate(binned):
                key = (node - first) * BINS + own
                g = np.bincount(key, slope, count * BINS).reshape(count, BINS).cumsum(axis=1)
                h = np.bincount(key, weight, count * BINS).reshape(count, BINS).cumsum(axis=1)
                gs, hs = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (gs - g)**2 / (hs - h + 1) - gs**2 / (hs + 1)
                gain[(h < LEAST_WEIGHT) | (hs - h < LEAST_WEIGHT)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(count), at]
                for i in np.flatnonzero(top > best + 1e-9):
                    best[i], cut[i], feature[first + i], threshold[first + i] = top[i], at[i], f, edges[f][at[i]]
            own = binned[feature[node], np.arange(len(rows))]
            node = 2 * node + 1 + (own > cut[node - first])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> Trees:
    """A model of ``labels(doc_id, label)`` from the texts of ``docs(doc_id, text)``.

    Uses the ``most_rows`` labelled documents with the smallest hash of their id, so a
    rerun learns the same. Rows without id or label are left out.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = first_rows(known, [F.xxhash64("doc_id"), "doc_id", "label"], most_rows)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([statistics(t) for t in batch["text"]], columns=STATISTICS)
            yield rows.assign(doc_id=batch["doc_id"].to_numpy(), label=batch["label"].to_numpy())

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    schema = ", ".join(f"{name} double" for name in STATISTICS) + ", doc_id long, label double"
    rows = texts.mapInPandas(measured, schema).limit(2 * most_rows).toPandas().sort_values(["doc_id", "label", *STATISTICS])
    return fit(rows[STATISTICS].to_numpy(dtype=float), rows["label"].to_numpy(dtype=float))


def with_quality(docs: DataFrame, trees: Trees, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality as ``name``; no text scores NULL.

    Texts that are NULL, empty or blank are all scored as texts without words. A column
    of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts], dtype=float).reshape(-1, len(STATISTICS))
        return pd.Series(trees.score(rows))

    return docs.withColumn(name, score(F.col("text").cast("binary")))
