"""Token-id files of directly addressable codes.

An id is cut into bytes, lowest first. Level 0 holds the lowest byte of every id, level 1
the next byte of those that have one, and so on; a bitmap per level tells which ids go on.
A directory of the ones before each block of the bitmap gives the place in the next level,
so any token is read by a few lookups, without decoding its neighbours.

File layout, all numbers little-endian: ``TOKS``, version, documents, tokens, levels (four
32-bit numbers), document ids (64-bit), document starts with the end (64-bit), then per level its
length (64-bit), bytes, bitmap and directory (32-bit). Every file ends with ``SKOT``.
Spark's own writer puts the files in place, so any storage works and only finished tasks
leave files.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END, VERSION = b"TOKS", b"SKOT", 1
RANK_BITS = 512
TOKENS_PER_FILE = 4 << 20
CACHED_WORDS = 500_000
#: Case, blanks, accents, marks and scripts in which tokenizers differ.
PROBE = "Ab  ab\n ab ÉTÉ été e\u0301 naïve 漢字 हिन्दी can't x.y, 12 a"
NO_ID = -(2**63)  # stands for a NULL document id


class WordTokens(dict):
    """Token ids of texts, put together from those of their words where that is right.

    A tokenizer that folds case and drops white space gives a text the ids of its words one
    after the other, so each word is encoded once per worker. Plain words go to the
    tokenizer's model directly, all others, and texts with special tokens, through the whole
    tokenizer. A tokenizer that treats ``PROBE`` in another way gets whole texts. Values are
    ids as 32-bit little-endian bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters: dict[int, str] = {}
        self.by_words = self.tokenizer.pre_tokenizer is not None and self.joined(PROBE.lower()) == self.whole(PROBE)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def word(self, word: str) -> bytes:
        if not (word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)):
            return self.whole(word)
        if not word.isascii():
            for letter in set(map(ord, word)) - self.letters.keys():
                self.letters[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(letter)))
            word = word.translate(self.letters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".," and word[:-1].lower().isalpha():  # some letters fold to a letter and a mark
            return self[word[:-1]] + self[word[-1]]
        if len(self) >= CACHED_WORDS:
            self.clear()
            self[""] = b""
        self[word] = ids = self.word(word)
        return ids

    def encode(self, text: str) -> bytes:
        lowered = text.encode().lower().decode()  # A-Z only
        if not self.by_words or any(token in lowered for token in self.special):
            return self.whole(text)
        return self.joined(lowered)

    def joined(self, lowered: str) -> bytes:
        return b"".join([self[word] for word in lowered.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per worker process, so that its words outlive a task."""
    return WordTokens(path)


def pack(doc_ids: list[int], starts: np.ndarray, tokens: np.ndarray) -> bytes:
    """The bytes of one file, without its closing mark."""
    levels, rest = [], tokens.astype("<u4")
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (RANK_BITS // 8)))
        ones = np.bitwise_count(bitmap).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
        levels += [np.int64(len(rest)).tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = np.array([VERSION, len(doc_ids), len(tokens), len(levels) // 4], dtype="<u4").tobytes()
    return b"".join([START, head, np.array(doc_ids, dtype="<i8").tobytes(), starts.astype("<i8").tobytes(), *levels])


class TokenFile:
    """Reads a file's bytes (or a memory map of them) in place."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        if self.data[:4] != START or self.data[-4:] != END:
            raise ValueError("not a whole token file")
        self.at = 4
        version, docs, self.n_tokens, levels = map(int, self._take("<u4", 4))
        if version != VERSION:
            raise ValueError(f"token file version {version} is not known")
        self.doc_ids, self.starts = self._take("<i8", docs), self._take("<i8", docs + 1)
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<i8", 1)[0])
            blocks = -(-n // RANK_BITS)
            self.levels.append((self._take("u1", n), self._take("u1", blocks * RANK_BITS // 8), self._take("<u4", blocks + 1)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, dtype=kind, count=count, offset=self.at)
        self.at += found.nbytes
        return found

    def token(self, i: int) -> int:
        """Token ``i`` of the file by direct access."""
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = bitmap[block * RANK_BITS // 8:(i >> 3) + 1].copy()
            before[-1] &= (1 << (i & 7)) - 1
            i = int(ranks[block]) + int(np.bitwise_count(before).sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids at once."""
        values, places = np.zeros(self.n_tokens, dtype="<u4"), np.arange(self.n_tokens)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            values[places] |= chunks.astype("<u4") << np.uint32(8 * level)
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return values


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, tokens_per_file: int = TOKENS_PER_FILE) -> None:
    """``docs(doc_id, text)`` as token files below ``path``, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Each
    document ends with ``end_id``; NULL and empty texts have that id alone. NULL ids come
    first, rows with equal ids follow each other by text. A document is never cut, so a
    very long one makes a longer file. Other columns are ignored.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_tokens(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        ids, parts, size = [], [], 0

        def packed() -> pd.DataFrame:
            starts = np.cumsum([0, *(len(p) // 4 for p in parts)])
            return pd.DataFrame({"file": [pack(ids, starts, np.frombuffer(b"".join(parts), dtype="<u4"))]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids.append(doc_id)
                parts.append(encoder.encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= tokens_per_file:
                    yield packed()
                    ids, parts, size = [], [], 0
        if ids:
            yield packed()

    ready = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ready = ready.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ready.mapInPandas(encoded, "file binary").select(F.col("file").cast("string"))
    files.write.option("lineSep", END.decode()).option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it over all files; ``ids_crc32`` is
    the checksum of its ids as unsigned 32-bit little-endian numbers.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                if not len(content):
                    continue
                file = TokenFile(content)
                data, starts = memoryview(file.tokens().tobytes()), file.starts
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pd.DataFrame({"file": name, "doc_id": file.doc_ids, "within": starts[:-1], "n_tokens": np.diff(starts), "ids_crc32": sums})

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            files = [(name, TokenFile(content)) for name, content in zip(batch["path"], batch["content"]) if len(content)]
            yield pd.DataFrame([(name, file.n_tokens, file.doc_ids[0]) for name, file in files], columns=["file", "size", "first"])

    schema = "file string, doc_id long, within long, n_tokens long, ids_crc32 long"
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInPandas(decoded, schema)
    sizes = files.mapInPandas(heads, "file string, size long, first long")
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    named = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return rows.join(offsets, "file").select(named, (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
