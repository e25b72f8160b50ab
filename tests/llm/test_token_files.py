import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import token_files as tf

TOKENIZER = tf.tokenizer_file("word_bpe_49k.json")


def test_every_token_is_read_directly():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50_000, 3000), rng.integers(0, 2**32, 700), np.arange(5), np.zeros(0, int), np.full(1025, 256)):
        file = tf.TokenFile(tf.pack([7, 9], np.array([0, 2, len(ids)]), ids.astype("<u4")) + tf.END)
        assert file.tokens().tolist() == ids.tolist() == [file.token(i) for i in range(len(ids))]
    with pytest.raises(ValueError):
        tf.TokenFile(b"TOKS cut off")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_equals_the_whole_text(name):
    path = tf.tokenizer_file(name)
    whole, words = Tokenizer.from_file(path), tf.word_tokens(path)
    assert words.by_words == (path == TOKENIZER)
    texts = ["It's The end. It's, like, 42nd...", "ÉTÉ été été naïve x\ty", "<|endoftext|> a<|ENDOFTEXT|>b", "ΟΔΟΣ ß İx ǅ İ.",
             "한 한국 日本語,", "\x1c a\x1fb  c", " .. ,a., 3.14 don't DON'T", "", "👩‍👩‍👧 ok", "Straße, größer."]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_files_round_trip(spark, tmp_path):
    rows = [(5, "Some words here", "x"), (1, None, None), (3, "", None), (5, "again", None), (None, "no id", None), (-4, "été " * 50_000, None)]
    rows += [(i, f"text number {i}", None) for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    tf.write_token_files(docs, str(tmp_path / "out"), TOKENIZER, end_id=2, tokens_per_file=40)
    files = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert len(files) > 5
    whole, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = [tuple(r) for r in tf.read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()]
    assert got == want


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(none, str(tmp_path / "out"), TOKENIZER, end_id=2)
    assert tf.read_token_files(spark, str(tmp_path / "out")).count() == 0
