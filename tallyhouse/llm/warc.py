"""Web archives (WARC 1.1): written from pages, read back as one nested row per capture.

A capture is a request, a response and a metadata record. The first and the last name the
response in ``WARC-Concurrent-To``; reading joins the three through it, wherever they lie.
A page whose payload was already captured gets a revisit record instead of a response: the
HTTP head alone, referring to the capture that holds the payload.

Every record is a gzip member of its own, so it can be read by its place without unpacking
what lies before it. Spark's own writer puts the archives in place, one per row of packed
bytes; they end with an empty member, and Spark names them ``.txt``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyhouse.llm.common import stored

BREAK = "\r\n"
RECORD_END = b"\r\n\r\n"
END = gzip.compress(b"", mtime=0)
ARCHIVE_BYTES = 16 << 20
RECORDS_AT_ONCE = 2000
BYTES_AT_ONCE = 16 << 20
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, uri string, date string, "
          "payload_digest string, payload_bytes long, fields string, payload binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32, as archives write it."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_head(kind: Column | str, headers: dict[str, Column], length: Column) -> Column:
    """A record up to the start of its block of ``length`` bytes; NULL headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines,
                                F.concat(F.lit("Content-Length: "), length.cast("string"))), F.lit(BREAK * 2))


def record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    return F.concat(record_head(kind, headers, F.octet_length(block)), block)


@F.pandas_udf(BinaryType())
def deflated(texts: pd.Series) -> pd.Series:
    """Texts packed quickly, so that less is stored and shuffled before the archives are written."""
    return texts.map(lambda text: zlib.compress(text.encode(), 1))


def packed(archive_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs rows of ``request, capture, payload, metadata`` into archives; the payload is deflated or NULL."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                capture = row.capture.encode() + (zlib.decompress(row.payload) if row.payload else b"")
                for whole in (row.request.encode(), capture, row.metadata.encode()):
                    members.append(gzip.compress(whole + RECORD_END, 6, mtime=0))
                    size += len(members[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [b"".join(members)]})
                    members, size = [], 0
        if members:
            yield pd.DataFrame({"archive": [b"".join(members)]})

    return pack


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """``pages(page_id, url, html)`` as gzipped archives below ``path``.

    An archive is closed by the capture with which it reaches ``archive_bytes``, so only a
    very long page makes a much longer one. Other columns are ignored.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` is stored as response (of repeated rows one; NULL ids last) and the others
    revisit it. A NULL payload is stored as an empty one, a NULL url as an empty target.
    """
    html = F.coalesce("html", F.lit(""))
    marked = stored(pages.select("page_id", "url", F.octet_length(html).alias("size"), base32_sha1(html).alias("digest"),
                                 deflated(html).alias("payload"), F.monotonically_increasing_id().alias("row")), "pages")
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), F.col("page_id").alias("id"), F.col("row").alias("row"))
    firsts = stored(marked.groupBy("digest").agg(F.min(order)["row"].alias("first")), "payloads")
    rows = marked.join(firsts, "digest")

    new = (F.col("row") == F.col("first")) | (F.col("size") < least_bytes)
    urn = lambda row, kind: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat(F.lit(f"{kind} "), row.cast("string"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))
    main = urn(F.col("row"), "capture")
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    about = {"WARC-Target-URI": uri, "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("size").cast("string"), F.lit(BREAK * 2))
    capture = record_head(F.when(new, "response").otherwise("revisit"), {
        "WARC-Record-ID": main, **about, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(~new, urn(F.col("first"), "capture")),
        "WARC-Profile": F.when(~new, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response")}, F.octet_length(http) + F.when(new, F.col("size")).otherwise(0))
    request = record("request", {"WARC-Record-ID": urn(F.col("row"), "request"), "WARC-Concurrent-To": main, **about,
                                 "Content-Type": F.lit("application/http; msgtype=request")},
                     F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{BREAK * 2}")))
    metadata = record("metadata", {"WARC-Record-ID": urn(F.col("row"), "metadata"), "WARC-Concurrent-To": main, **about,
                                   "Content-Type": F.lit("application/warc-fields")},
                      F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(BREAK)))
    records = rows.select(request.alias("request"), F.concat(capture, http).alias("capture"),
                          F.when(new, F.col("payload")).alias("payload"), metadata.alias("metadata"))
    archives = records.mapInPandas(packed(archive_bytes), "archive binary").select(F.col("archive").cast("string"))
    (archives.write.option("lineSep", END.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", 1).text(path))


def parse(archive: BinaryIO) -> Iterator[dict]:
    """The records of an unpacked archive one by one, cut by their stated lengths."""
    while first := archive.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {first[:40]!r}")
        head = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        size = int(head["content-length"])
        block = archive.read(size)
        if len(block) < size or archive.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"the record {head.get('warc-record-id')} is cut off")
        yield head | {"block": block}


def described(head: dict, payloads: bool) -> tuple:
    """A row of ``RECORD``. A revisit states the length and digest of its full payload."""
    kind, block = head["warc-type"], head["block"]
    digest = size = payload = None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if kind == "revisit":
            digest, payload = head["warc-payload-digest"].removeprefix("sha1:"), None
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    fields = block.decode() if kind == "metadata" else None
    return (kind, head["warc-record-id"], head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"),
            head.get("warc-date"), digest, size, fields, payload if payloads else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``; without ``payloads`` only their digests.

    Archives are unpacked as a stream: a task holds one packed archive and the records of one batch.
    """
    names = [column.split()[0] for column in RECORD.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for head in parse(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    rows.append(described(head, payloads))
                    size += len(head["block"]) if payloads else 0
                    if len(rows) == RECORDS_AT_ONCE or size >= BYTES_AT_ONCE:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request, response, metadata``.

    ``response`` is the response or revisit record. Records that name no other one are the
    head of their capture; a missing part is NULL, of several alike the first by id stays.
    """
    whole = F.struct("record_id", *(c for c in records.columns if c not in ("record_id", "concurrent_to")))
    part = lambda *kinds: F.min_by(F.when(F.col("type").isin(*kinds), whole), F.when(F.col("type").isin(*kinds), F.col("record_id")))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))
