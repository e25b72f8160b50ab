"""Allow or block pages by their url: rules first, then a model of the url's words.

Host names join words without blanks. A unigram model, counted over the words of all
pages, finds the likeliest split of such a name (Viterbi). A multinomial naive Bayes model
then scores the words of host and path. It learns from the urls that the rules decide, so
it carries the rules' choices over to urls that no rule fits.

Both models stay whole tables, so the rarest word counts like any other. Different names are
split and scored once each, by joins with the words found inside them; pages then add up the
scores of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import ascii_lower, stored

LONGEST_WORD = 24
PIECES_AT_ONCE = 100_000
NAMES = r"[0-9]+|\p{L}+"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, PARTS, 1)), F.regexp_extract(url, PARTS, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else NULL.

    A rule ``(verdict, "example.com/en/")`` fits its host with all subdomains, where the
    path starts with the rule's. Rules become one expression, so they should be few.
    """
    chosen, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        chosen, verdict = F.when(fits, rule).otherwise(chosen), F.when(fits, decision).otherwise(verdict)
    return chosen, verdict


def word_counts(pages: DataFrame) -> DataFrame:
    """``(word, uses)`` of all words in the pages' texts."""
    plain = F.regexp_replace(ascii_lower(F.coalesce("html", F.lit(""))), "<[^>]*>", " ")
    words = pages.select(F.explode(F.split(plain, "[^a-z]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))


def split_name(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of a name into words; pieces without a cost start at ``unknown`` and cost more by length."""
    best = [(0.0, 0)]  # cost up to a place, and where its last word starts
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], unknown + 2.5 * (end - start)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def pieces_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(id, name)`` to all stretches of the names that could be words."""
    for batch in batches:
        found: set[tuple[int, str]] = set()
        for number, name in zip(batch["id"], batch["name"]):
            for start in range(len(name)):
                found.update((number, name[start:end]) for end in range(start + 1, min(start + LONGEST_WORD, len(name)) + 1))
                if len(found) > PIECES_AT_ONCE:
                    yield pd.DataFrame(list(found), columns=["id", "word"])
                    found = set()
        yield pd.DataFrame(list(found), columns=["id", "word"])


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Different ``names(name)`` with their words, by the counts of ``words(word, uses)``."""
    total, rarest = words.agg(F.sum("uses"), F.min("uses")).first()
    total, rarest = total or 1, rarest or 1
    unknown = math.log(total / rarest) + 2

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(text, {k["word"]: math.log(total / k["uses"]) for k in own} if own is not None else {}, unknown)
                          for text, own in zip(texts, known)], dtype=object)

    numbered = stored(names.select(F.monotonically_increasing_id().alias("id"), "name"), "names")
    inside = numbered.mapInPandas(pieces_of, "id long, word string").join(words, "word")
    known = inside.groupBy("id").agg(F.collect_set(F.struct("word", "uses")).alias("known"))
    return numbered.join(known, "id", "left").select("name", split("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages(page_id, url, html)`` to ``page_id, host, path, rule, verdict, block_score``.

    ``verdict`` is the rule's where one fits, else ``block`` when the model's log odds
    ``block_score`` are above 0, otherwise ``allow``. NULL urls have empty parts and are
    judged by the shares of the verdicts alone. Repeated rows are judged alike, urls and
    texts of any length as a whole. Further columns are left out.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = rule_for(F.col("host"), F.col("path"), rules)
    rows = stored(parts.select("*", rule.alias("rule"), decided.alias("decided"), F.monotonically_increasing_id().alias("row")), "urls")

    def named(part: str, text: Column) -> Column:  # digits count as one word
        return F.transform(F.regexp_extract_all(text, F.lit(NAMES), F.lit(0)), lambda n: F.struct(
            F.lit(part).alias("part"), F.when(F.rlike(n, F.lit("^[0-9]")), "0").otherwise(n).alias("name")))

    uses = rows.select("row", "decided", F.explode(F.concat(named("host", F.col("host")), named("path", F.lower("path")))).alias("of")).select("row", "decided", "of.*")
    blocked, allowed = F.count_if(F.col("decided") == "block"), F.count_if(F.col("decided") == "allow")
    taught = uses.groupBy("part", "name").agg(blocked.alias("block"), allowed.alias("allow"))
    names = taught.select("name").distinct()
    split = stored(taught.join(split_names(names, word_counts(pages)), "name"), "split-names")

    tokens = split.select("part", "block", "allow", F.explode("words").alias("word")).groupBy("part", "word").agg(
        F.sum("block").alias("block"), F.sum("allow").alias("allow")).where("block + allow > 0")
    of_block, of_allow, different = tokens.agg(F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0)), F.count(F.lit(1))).first()
    share = lambda kind, total: F.log((F.col(kind) + 1) / (total + different + 1))
    odds = tokens.select("part", "word", (share("block", of_block) - share("allow", of_allow)).alias("odds"))
    scores = (split.select("part", "name", F.explode("words").alias("word")).join(odds, ["part", "word"])
              .groupBy("part", "name").agg(F.sum("odds").alias("score")))

    n_block, n_allow = rows.agg(blocked, allowed).first()
    prior = math.log(n_block + 1) - math.log(n_allow + 1)
    summed = uses.select("row", "part", "name").join(scores, ["part", "name"]).groupBy("row").agg(F.sum("score").alias("score"))
    # Sums in another order may differ in their last digits; a rerun must not change a verdict.
    scored = rows.join(summed, "row", "left").withColumn("block_score", F.round(F.lit(prior) + F.coalesce("score", F.lit(0.0)), 9))
    verdict = F.coalesce("decided", F.when(F.col("block_score") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
