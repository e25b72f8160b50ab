"""Documents to training tokens: keep good texts, one of each near-duplicate group, none
with benchmark passages, mixed by source weights and written as token files.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``. Its result is written as
Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, jobs, quality_classifier, simhash_dedup, source_mixing
from tallyhouse.llm.common import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = jobs.quality_model(docs, read_table(spark, sf_dir, "labels"))
    score = max(docs.columns, key=len) + " score"  # longer than any name, so no column of the documents is replaced
    return quality_classifier.with_quality(docs, model, score).where(f"`{score}` >= 0.5").drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, three times at most."""
    return source_mixing.mix(docs, jobs.SOURCE_WEIGHTS, most_copies=3)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as token files; returned is where each document lies in them."""
    return jobs.token_index(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
