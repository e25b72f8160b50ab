import random
from collections import Counter

import corpus_pipeline as cp
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `quality score` string"


def prose(seed: int, size: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["tree", "of", "House", "walk,", "été.", "the"]) + "a" * rng.randrange(9) for _ in range(size))


def documents(spark, texts, sources=("web",)):
    rows = [(i, text, "en", sources[n % len(sources)], len(text or ""), "own") for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


PASSAGE = " ".join(f"question{i}" for i in range(12))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        str(folder / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_quality_stage_keeps_good_documents_whole(spark, tables):
    texts = [(i, prose(i) if i % 2 == 0 else prose(i).upper().replace(" ", "!! ")) for i in range(300)]
    docs = documents(spark, texts)
    kept = cp.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    wrong = {r.doc_id for r in rows} ^ set(range(0, 300, 2))
    assert len(wrong) < 0.03 * 300 and {r["quality score"] for r in rows} == {"own"}


def test_one_document_of_each_group_stays(spark, tables):
    texts = [(i, prose(i % 10, 40)) for i in range(50)] + [(100, prose(100))]
    docs = documents(spark, texts)
    kept = cp.drop_copies(spark, docs, tables)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == Counter({text for _, text in texts})


def test_benchmark_passages_go(spark, tables):
    texts = [(1, f"{prose(1)} {PASSAGE}"), (2, prose(2)), (3, None), (4, " ".join(PASSAGE.split()[:9])), (None, PASSAGE), (None, prose(3))]
    docs = documents(spark, texts)
    kept = cp.drop_benchmark_text(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.text for r in kept.collect()))) == sorted(str(texts[i][1]) for i in (1, 2, 3, 5))


def test_mix_follows_the_source_weights(spark, tables):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(600)], sources=("a", "b", "c"))
    mixed = cp.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    words = Counter()
    for r in rows:
        words[r.source] += len(r.text.split())
    # 12,000 words shared by 5, 2 and 1; no source is asked for more than three times its size.
    assert all(abs(words[source] - 1500 * weight) <= 20 for source, weight in (("a", 5), ("b", 2), ("c", 1)))
    assert max(Counter(r.doc_id for r in rows).values()) <= 3


def test_token_stage_and_empty_documents(spark, tables):
    docs = documents(spark, [(3, "a tree"), (1, None), (2, "a house")])
    rows = sorted(cp.write_tokens(spark, docs, tables).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3]
    assert [r.start for r in rows] == [0, rows[0].n_tokens, rows[0].n_tokens + rows[1].n_tokens] and rows[0].n_tokens == 1

    for name, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
