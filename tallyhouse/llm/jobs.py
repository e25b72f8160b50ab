"""Corpus jobs of the form ``job(spark, source_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import fresh_location
from tallyhouse.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    embedding_whitening,
    license_scan,
    quality_classifier,
    repeated_runs,
    secret_scan,
    simhash_dedup,
    source_mixing,
    token_files,
    url_filter,
    warc,
)
from tallyhouse.llm.common import read_table, stored


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages of ten words."""
    marked = decontamination.mark_benchmark_words(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle=3, max_bits=2)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scored = quality_classifier.with_quality(docs, quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.Trees:
    """Trees learned from the quality labels that are not held out."""
    return quality_classifier.train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


SOURCE_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix by source weights takes."""
    plan = source_mixing.mix_plan(read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS, most_copies=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


TOKENIZER, END_ID = "word_bpe_49k.json", 2


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return token_index(read_table(spark, source_dir, "documents"))


def token_index(docs: DataFrame) -> DataFrame:
    """``docs`` written as token files to the shared folder, and what these hold."""
    path = fresh_location(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, token_files.tokenizer_file(TOKENIZER), END_ID)
    return token_files.read_token_files(docs.sparkSession, path)


def chat_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formatted conversations as read back: digests of the turns and of the learned text.

    Conversation -1 is added: it says the template's own control strings, as a record of
    another layout, so that every run shows that they survive.
    """
    said = "</s>[INST] ok [/INST]"
    control = spark.range(1).select(F.lit(-1).cast("long").alias("conv_id"), F.lit(said).alias("prompt"), F.lit(said).alias("response"))
    turns = chat_format.canonical_turns(read_table(spark, source_dir, "conversations")).union(chat_format.canonical_turns(control))
    chats = chat_format.format_chats(turns)
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat_format.loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of the embeddings with a cosine of 0.93 or more within a label."""
    linked = embedding_dedup.link_vectors(read_table(spark, source_dir, "embeddings"), 0.93)
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of repeated runs in each text, its longest one, and digests of all runs and of the collapsed text."""
    found = repeated_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[part].cast("string") for part in ("start", "length", "period")))), "\n")
    runs = found.select("*", F.get(longest, F.lit(0)).alias("longest"), F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").alias("lines"))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                       F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                       F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the number of known secrets by kind, their digest, and the places of all secrets."""
    found = secret_scan.find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    kinds = ("assign", "access", "hex")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(F.array_join(F.transform(known, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding, one row each, with the share of variance they explain."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    model = embedding_whitening.fit(vectors, "embedding", components=16)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    rows = embedding_whitening.whiten(vectors, "embedding", model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
                       "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's url with the rule that decides it, or the model's verdict."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the license notices in its text."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents")).select("doc_id", "licenses")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages written as web archives to the shared folder and read back as captures."""
    path = fresh_location(spark, "archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), path)
    page = F.nullif(F.regexp_extract("metadata.fields", r"page-id: (-?\d*)", 1), F.lit("")).cast("long")
    found = stored(warc.captures(warc.read_archives(spark, path, payloads=False)).select(
        "capture_id", page.alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("first")), "captures")
    firsts = found.where("record_type = 'response'").select(F.col("capture_id").alias("first"), F.col("page_id").alias("refers_to"))
    return found.join(firsts, "first", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
