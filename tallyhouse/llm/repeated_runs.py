"""Stretches in which a text repeats itself word for word, found in a grammar of the text.

Re-Pair replaces the most frequent pairs of neighbours by new symbols until no pair occurs
twice. A repeated passage thus becomes one symbol, however often it occurs. Every run lies
in a smallest symbol whose halves it connects, so it is enough to look for runs across the
boundary inside each symbol, once, and to carry them to all places that the symbol stands for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import own_columns

SCRAMBLE = 2654435761  # odd: maps 32-bit numbers one to one
PERIODS_AT_ONCE = 1 << 20


@dataclass
class Rule:
    """A symbol for two neighbours; ``start``, ``middle`` and ``end`` are those of its first place."""

    parts: tuple[int, int]
    start: int
    middle: int
    end: int


def grammar(words: np.ndarray) -> dict[int, Rule]:
    """Re-Pair rules of word ids, each after the rules it uses; the last one is the whole text.

    Each pass replaces every pair that is more frequent than the pairs overlapping it.
    """
    rules: dict[int, Rule] = {}
    symbols, starts = words.astype(np.int64), np.append(np.arange(len(words)), len(words))
    following = int(words.max()) + 1
    while len(symbols) > 1:
        kinds, first, which, counts = np.unique(symbols[:-1] * following + symbols[1:], return_index=True, return_inverse=True, return_counts=True)
        if counts.max() > 1:
            rank = np.concatenate([[0], counts[which] * 2**32 + which * SCRAMBLE % 2**32, [0]])
            taken = np.flatnonzero((counts[which] > 1) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:]))
            block = np.maximum.accumulate(np.where(np.diff(taken, prepend=-2) > 1, taken, 0))
            taken = taken[(taken - block) % 2 == 0]  # equal pairs overlap in a repeated symbol
        else:  # nothing repeats any more: neighbours are joined to a balanced tree
            taken = np.arange(0, len(symbols) - 1, 2)
        used, new = np.unique(which[taken], return_inverse=True)
        for number, at in enumerate(taken[np.unique(new, return_index=True)[1]].tolist()):
            rules[following + number] = Rule((int(symbols[at]), int(symbols[at + 1])), int(starts[at]), int(starts[at + 1]), int(starts[at + 2]))
        symbols[taken] = following + new
        symbols, starts = np.delete(symbols, taken + 1), np.delete(starts, taken + 1)
        following += len(used)
    return rules


def equal_stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` whose words equal those ``period`` later."""
    low, high, step = at, at, 8
    while high < len(words) - period:
        end = min(high + step, len(words) - period)
        differ = words[high:end] != words[high + period:end + period]
        if differ.any():
            high += int(differ.argmax())
            break
        high, step = end, step * 2
    step = 8
    while low > 0:
        begin = max(low - step, 0)
        differ = (words[begin:low] != words[begin + period:low + period])[::-1]
        if differ.any():
            low -= int(differ.argmax())
            break
        low, step = begin, step * 2
    return low, high


def squares(words: np.ndarray, rules: list[Rule], right: bool, repeats: int) -> dict[int, list[int]]:
    """Periods that follow each other twice right (or left) of a rule's middle, by rule number.

    All periods of many rules are tested at once, by sums that are equal for equal stretches
    and hardly ever for others.
    """
    factors = np.cumprod(np.full(len(words) + 1, SCRAMBLE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * factors[:-1])])
    start, middle, end = np.array([(r.start, r.middle, r.end) for r in rules]).T
    most = np.minimum((end - middle if right else middle - start) // 2, (end - start) // repeats)
    found: dict[int, list[int]] = {}
    for some in np.array_split(np.arange(len(rules)), int(most.sum()) // PERIODS_AT_ONCE + 1):
        rule = np.repeat(some, most[some])
        period = np.arange(len(rule)) - np.repeat(np.cumsum(most[some]) - most[some], most[some]) + 1
        first = middle[rule] if right else middle[rule] - 2 * period
        once, twice = sums[first + period] - sums[first], sums[first + 2 * period] - sums[first + period]
        for at in np.flatnonzero(once * factors[period - 1] == twice).tolist():
            found.setdefault(int(rule[at]), []).append(int(period[at]))
    return found


def runs_across(words: np.ndarray, rules: list[Rule], repeats: int, shortest: int) -> list[list[tuple[int, int, int]]]:
    """For each rule ``(start, end, period)`` of the runs on both sides of its middle, relative to its start.

    At least half of a run's four or more repeats lie on one side, so its period follows
    itself there. Periods are tried from the smallest on, and their multiples left out.
    """
    found: list[set] = [set() for _ in rules]
    for right in (True, False):
        for number, periods in squares(words, rules, right, repeats).items():
            rule, smaller = rules[number], []
            own, middle = words[rule.start:rule.end], rule.middle - rule.start
            for period in periods:
                if any(period % other == 0 and reach >= period for other, reach in smaller):
                    continue
                low, high = equal_stretch(own, middle if right else middle - 1 - period, period)
                end = high + period
                smaller.append((period, end - middle if right else middle - low))
                if low < middle < end and end - low >= max(shortest, repeats * period):
                    found[number].add((low, end, period))
    return [sorted(runs) for runs in found]


def runs_in(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs in word ids, by the rules of their grammar."""
    rules = grammar(words)
    long = [symbol for symbol, rule in rules.items() if rule.end - rule.start >= shortest]
    runs = dict(zip(long, runs_across(words, [rules[symbol] for symbol in long], repeats, shortest)))
    holds: set[int] = set()  # symbols with a run inside
    for symbol in long:
        if runs[symbol] or holds.intersection(rules[symbol].parts):
            holds.add(symbol)
    places: dict[int, list[int]] = {symbol: [] for symbol in holds}
    if rules and (whole := next(reversed(rules))) in holds:
        places[whole] = [0]
    found = set()
    for symbol in sorted(holds, reverse=True):
        rule = rules[symbol]
        for part, offset in zip(rule.parts, (0, rule.middle - rule.start)):
            if part in holds:
                places[part].extend(place + offset for place in places[symbol])
        found.update((period, place + low, place + end) for low, end, period in runs[symbol] for place in places[symbol])
    merged: list[tuple[int, int, int]] = []
    for period, low, end in sorted(found):
        if merged and merged[-1][2] == period and low + period <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), period)
        else:
            merged.append((low, end, period))
    return sorted(merged)


def stretches(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Where runs can be: each word of a run occurs ``repeats`` times, each pair once less."""
    frequent = np.bincount(words)[words] >= repeats
    at = np.flatnonzero(frequent[:-1] & frequent[1:])
    _, which, counts = np.unique(words[at] * len(words) + words[at + 1], return_inverse=True, return_counts=True)
    joined = np.zeros(len(words) + 1, dtype=np.int8)
    joined[at[counts[which] >= repeats - 1] + 1] = 1
    edges = np.flatnonzero(np.diff(joined, append=0))
    return [(low, high + 1) for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()) if high + 1 - low >= shortest]


def repeated_runs(words: list[bytes], repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a text's words, by start and period."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    if len(words) < shortest or len(words) - len(numbers) < repeats - 1:
        return []
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    return [(low + start, end - start, period) for low, high in stretches(ids, repeats, shortest)
            for start, end, period in runs_in(ids[low:high], repeats, shortest)]


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """``docs(text)`` with ``runs`` and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of words, none longer with the same period, that holds its smallest
    period at least ``repeats`` times and has ``shortest`` words or more. ``runs`` lists
    start (a word number from 0), length and period. Words are separated by ASCII blanks;
    ``collapsed`` joins the kept ones by one space. NULL and empty texts have no runs and
    collapse to an empty text. Rows stay as they are, repeated ones too; columns of
    ``docs`` with the added names are replaced. One text must fit in memory.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.split() if text else []
            runs = repeated_runs(words, repeats, shortest)
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = docs.select(*own_columns(docs, "runs", "collapsed"), collapse(F.col("text").cast("binary")).alias("found runs"))
    return found.select(*own_columns(docs, "runs", "collapsed"), "found runs.runs", F.col("found runs.collapsed").cast("string").alias("collapsed"))
