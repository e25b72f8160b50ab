"""Benchmark passages in training documents, found with a positional inverted index.

Built-in functions only. The benchmark's texts are cut into windows of consecutive words
(phrases). The index holds the postings (term, document, position) of the terms that the
search reads: for every phrase its two rarest ones, by their counts over all documents.
A phrase's lists are intersected from the rarest on, each position shifted by the term's
offset in the phrase, and the few places left are compared word by word.

One index serves the whole benchmark, however large: the documents are read once to count
terms, once to write the postings and once to compare. The benchmark's own tables are stored
before they are joined, so Spark knows their size: it broadcasts small ones, and postings
then stay beside their documents; larger ones are joined by shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import ascii_lower, stored

#: All of ASCII but digits and lower-case letters ends a word.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUERY_BYTES = 16 << 20  # words of proximity queries that are broadcast


def words_of(text: Column) -> Column:
    """Lower-cased words; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAKS), "")


def phrases_of(items: DataFrame, window: int) -> DataFrame:
    """``items(item_id, text)`` to distinct ``(phrase, words, items)``.

    A text of fewer words than ``window`` is one phrase, a text without words none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    cut = words.select("item_id", "all", F.explode(starts).alias("at")).select("item_id", F.slice("all", F.col("at"), window).alias("words"))
    return (cut.groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.monotonically_increasing_id().alias("phrase"), "words", "items"))


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart, with or without an id. Those that share a key are still compared each by its own text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms(term)`` occurs in ``docs(text)``; absent ones are left out."""
    return (docs.select(F.explode(words_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
            .join(terms, "term", "left_semi"))


def postings(docs: DataFrame, doc: Column, terms: DataFrame) -> DataFrame:
    """The index: ``(doc, term, position)`` of every use of ``terms(word, term)``."""
    return (docs.select(doc.alias("doc"), F.posexplode(words_of(F.col("text"))).alias("position", "word"))
            .join(terms, "word").select("doc", "term", "position"))


def phrase_places(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Where phrases may start: ``(doc, places)``, each a ``position`` with its ``candidates``.

    Both of a phrase's two rarest terms stand at their places there. ``candidates`` are
    the phrases with these terms, each with its offset from ``position``.
    """
    phrases = stored(phrases_of(items, window), "phrases")
    uses = phrases.select("phrase", F.posexplode("words").alias("offset", "term"))
    counts = stored(term_counts(docs, stored(uses.select("term").distinct(), "terms")).select(
        "term", "uses", F.monotonically_increasing_id().alias("id")), "term-counts")
    ranked = uses.join(counts, "term", "left").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "offset", "id"))).alias("terms"))
    rarest, second = F.col("terms")[0], F.try_element_at("terms", F.lit(2))
    lists = ranked.where(rarest["uses"] > 0).select(  # else no document can hold the phrase
        "phrase", rarest["id"].alias("first"), rarest["offset"].alias("offset"),
        F.coalesce(second["id"], rarest["id"]).alias("then"),
        (F.coalesce(second["offset"], rarest["offset"]) - rarest["offset"]).alias("apart"))
    plans = stored(lists.join(phrases, "phrase").groupBy("first", "then", "apart").agg(
        F.collect_list(F.struct("offset", "words", "items")).alias("candidates"))
        .withColumn("plan", F.monotonically_increasing_id()), "phrase-plans")

    wanted = plans.select(F.explode(F.array("first", "then")).alias("id")).distinct()
    terms = stored(wanted.join(counts, "id").select(F.col("term").alias("word"), F.col("id").alias("term")), "chosen-terms")
    index = stored(postings(docs, document_key(docs), terms), "postings")
    start = index.join(plans.select("plan", F.col("first").alias("term"), "then", "apart"), "term").select(
        "doc", "plan", F.col("then").alias("term"), F.col("position").alias("at"), (F.col("position") + F.col("apart")).alias("position"))
    both = start.join(index, ["doc", "term", "position"], "left_semi").select("doc", "plan", F.col("at").alias("position")).distinct()
    places = both.join(plans.select("plan", "candidates"), "plan")
    return stored(places.groupBy("doc").agg(F.collect_list(F.struct("position", "candidates")).alias("places")), "phrase-places")


def judged(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``(row, n_words, n_hit, item_ids)``; ``row`` is the whole document as a struct."""
    places = phrase_places(docs, items, window).select(F.col("doc").alias("place doc"), F.col("places").alias("place list"))
    joined = docs.join(places, document_key(docs) == F.col("place doc"), "left")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    with_words = joined.select(row, words_of(F.col("text")).alias("all"), F.col("place list").alias("places"))

    def true_phrases(place: Column) -> Column:
        start = lambda c: place["position"] - c["offset"]
        same = lambda c: (start(c) >= 0) & (F.slice("all", F.greatest(start(c), F.lit(0)) + 1, F.size(c["words"])) == c["words"])
        return F.transform(F.filter(place["candidates"], same), lambda c: F.struct(
            F.sequence(start(c), start(c) + F.size(c["words"]) - 1).alias("hit"), c["items"].alias("items")))

    found = with_words.select("row", F.size("all").cast("long").alias("n_words"), F.when(
        F.col("places").isNotNull(), F.flatten(F.transform("places", true_phrases))).alias("found"))
    return found.select(
        "row", "n_words",
        F.when(F.col("found").isNull(), 0).otherwise(F.size(F.array_distinct(F.flatten("found.hit")))).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("found.items"))), F.array()).alias("item_ids"))


def mark_benchmark_words(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages that its text holds.

    Adds ``n_words`` (words of the text), ``n_hit`` (words inside any occurrence of a
    phrase), ``item_ids`` (items with an occurring phrase, ascending). NULL and
    empty texts have no words and no hits. Rows with equal or NULL ``doc_id`` are judged
    each by its own text. Repeated items count once; an item without an id can hit words
    but is not listed. Columns of ``docs`` with the added names are replaced.
    """
    added = ["n_words", "n_hit", "item_ids"]
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return judged(docs, items, window).select(*own, *added)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark phrase, with the columns of ``docs``.

    Repeated rows and rows without an id stay like any other clean document.
    """
    return judged(docs, items, window).where("n_hit = 0").select("row.*")


def proximity_matches(docs: DataFrame, queries: DataFrame, span: int) -> DataFrame:
    """Documents where all words of a query stand within ``span`` words, in any order.

    ``queries(query_id, text)`` is a small query set (broadcast, so at most ``QUERY_BYTES``
    of text; more raises). Returns ``(query_id, doc_id, position)`` with the first such
    place. Queries without words match nothing; a repeated word needs one occurrence.
    """
    terms = queries.select("query_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    size = terms.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if size > QUERY_BYTES:
        raise ValueError(f"the queries hold {size} bytes of words; at most {QUERY_BYTES} are searched at once")
    needs = terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("needed"))
    words = terms.select("word", F.col("word").alias("term")).distinct()
    index = postings(docs, docs["doc_id"], F.broadcast(words)).withColumnRenamed("doc", "doc_id")
    uses = index.join(F.broadcast(terms.withColumnRenamed("word", "term")), "term")
    reach = (Window.partitionBy("query_id", "doc_id").orderBy("position").rangeBetween(0, span - 1))
    return (uses.withColumn("seen", F.size(F.collect_set("term").over(reach)))
            .join(F.broadcast(needs), "query_id").where("seen = needed")
            .groupBy("query_id", "doc_id").agg(F.min("position").alias("position")))
