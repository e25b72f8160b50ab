"""License notices in documents, by patience alignment with known notices.

Text and notice are aligned on the words that are unique in both: the longest run of such
anchors in the same order is kept, and the gaps between them are aligned in the same way.
Coverage is the share of the notice's words that found a partner.

Short notices of different licenses share most words. So the words that name the license,
its variant and version must also stand in the text, with no other words between them. Each
place where they do is the first anchor of an alignment with the words around it, so a notice
that occurs several times, or words strewn over a long text, don't mislead it. A notice
without such words is aligned with overlapping stretches of the text.

"Not released under the MIT License" is no notice, and a bare title such as "MIT License" is
one only on a line of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_texts import NOTICES, TELLING

WORD = re.compile(r"[^\W_]+")
NEGATIONS = {"not", "never", "t", "longer"}  # "isn't" is read as "isn", "t"
BESIDE_TITLE = 2


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def lines_and_words(text: str | None) -> tuple[list[int], list[str]]:
    """The words of a text, and the places at which its lines start, with the end."""
    starts, words = [0], []
    for line in (text or "").splitlines():
        words += words_of(line)
        starts.append(len(words))
    return starts, words


def align(text: list[str], notice: list[str], known: Sequence[tuple[int, int]] = ()) -> list[tuple[int, int]]:
    """Pairs of places with equal words, ascending on both sides, ``known`` ones among them.

    Equal words beside an anchor are paired even if they are not unique. The ends of text
    and notice are no anchors.
    """
    def gaps(edges: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        return [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]) if i + 1 < j and k + 1 < m]

    pairs, size = list(known), len(notice)
    todo = gaps([(-1, -1), *known, (len(text), size)])
    while todo:
        a, a_end, b, b_end = todo.pop()
        after, before = b > 0, b_end < size
        while after and a < a_end and b < b_end and text[a] == notice[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while before and a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        in_text, in_notice = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {word: i for i, word in enumerate(notice[b:b_end], b) if in_notice[word] == 1}
        anchors = longest_ascending([(i, place[word]) for i, word in enumerate(text[a:a_end], a) if in_text[word] == 1 and word in place])
        if anchors:
            pairs += anchors
            todo += gaps([(a - 1, b - 1), *anchors, (a_end, b_end)])
    return sorted(pairs)


def longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places ascend, by patience sorting."""
    tops, ends, before = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        before[pair] = ends[pile - 1] if pile else None
        tops[pile:pile + 1], ends[pile:pile + 1] = [pair[1]], [pair]
    found, at = [], ends[-1] if ends else None
    while at:
        found.append(at)
        at = before[at]
    return found[::-1]


def in_one_piece(phrase: list[str], notice: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether a phrase of the notice is aligned with words that follow each other."""
    place, size = {b: a for a, b in pairs}, len(phrase)
    return any(notice[b:b + size] == phrase and all(place.get(b + i) == a + i for i in range(size)) for b, a in place.items())


def places_of(phrase: list[str], words: list[str]) -> Iterator[int]:
    at = -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return
        if words[at:at + len(phrase)] == phrase:
            yield at


def denied(words: list[str], places: list[int], name: int) -> bool:
    """Whether a negation that is not part of the notice stands before the license's name."""
    verb = places[0] - (words[places[0]] == "under")
    return any(words[i] in NEGATIONS and i not in places for i in range(max(0, verb - 1), name))


def stretches(words: list[str], notice: list[str], phrases: Sequence[list[str]]) -> Iterator[tuple[int, list[str], list[tuple[int, int]]]]:
    """``(start, words, known pairs)`` of the parts of a text that may hold the notice."""
    size = len(notice)
    if not phrases:
        for start in range(0, max(1, len(words) - size), size):
            yield start, words[start:start + 2 * size], []
        return
    name = next(places_of(phrases[0], notice))
    for at in places_of(phrases[0], words):
        start = max(0, at - 2 * name)
        yield start, words[start:at + 2 * (size - name)], [(at - start + i, name + i) for i in range(len(phrases[0]))]


def find_notices(words: list[str], notices: Mapping[str, list[str]], least: float, telling: Mapping[str, list[list[str]]],
                 lines: list[int] | None = None) -> list[tuple[str, float, int, int]]:
    """``(name, coverage, first word, end)`` of every notice covered by at least ``least``.

    All ``telling`` phrases of the notice must be aligned in one piece each. A word of the
    text counts for one notice only, the one with most words aligned: a license that is
    part of another one, or quoted in it, is not found a second time. With ``lines``, the
    places at which lines start, a notice that is a mere name needs a line with at most
    ``BESIDE_TITLE`` other words.
    """
    present, found = set(words), []
    for name, notice in notices.items():
        size, phrases = len(notice), telling.get(name, ())
        if not size or len(words) < least * size or not all(present.issuperset(phrase) for phrase in phrases):
            continue
        own, title = set(notice), lines is not None and notice in phrases
        # Each distinct word that is missing costs at least one word of coverage.
        enough = lambda seen: size - len(own - seen) >= least * size
        if not enough(present):
            continue
        for start, stretch, known in stretches(words, notice, phrases):
            if not enough(set(stretch)):
                continue
            pairs = align(stretch, notice, known)
            if len(pairs) < least * size or not all(in_one_piece(phrase, notice, pairs) for phrase in phrases):
                continue
            places = [start + a for a, _ in pairs]
            if known and denied(words, places, start + known[0][0]):
                continue
            if title:
                line = bisect_right(lines, places[0])
                if places[-1] >= lines[line] or lines[line] - lines[line - 1] > size + BESIDE_TITLE:
                    continue
            found.append((name, size, places))
    taken, kept = set(), []
    for name, size, places in sorted(found, key=lambda f: (-len(f[2]), f[2][-1] - f[2][0], f[1], f[0])):
        if len(places) - len(taken.intersection(places)) >= least * size:
            kept.append((name, len(places) / size, places[0], places[-1] + 1))
            taken.update(places)
    return sorted(kept, key=lambda f: (f[2], f[0]))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8,
                  telling: Mapping[str, Sequence[str]] = TELLING) -> DataFrame:
    """``docs`` with ``licenses``: the notices in each text, in order.

    Each has its name, ``coverage`` (share of the notice's words found) and the places of
    its first word and its end. NULL and empty texts and those without a known notice have an empty list. A
    column named ``licenses`` is replaced.
    """
    known = {name: words_of(text) for name, text in notices.items()}
    phrases = {name: [words_of(phrase) for phrase in own] for name, own in telling.items()}

    @F.pandas_udf("array<struct<name:string,coverage:double,first:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("name", "coverage", "first", "end")
        rows = []
        for lines, words in map(lines_and_words, texts):
            rows.append([dict(zip(names, f)) for f in find_notices(words, known, least, phrases, lines)])
        return pd.Series(rows, dtype=object)

    return docs.withColumn("licenses", scan(F.col("text")))
