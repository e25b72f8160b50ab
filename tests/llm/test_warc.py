import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, warc


def test_archives_round_trip(spark, tmp_path):
    tricky = "WARC/1.1\r\n\r\n\r\n\r\nWARC-Type: response\r\nété 😀"
    htmls = {1: "<p>a</p>", 2: tricky, 3: "<p>a</p>", 4: None, 5: "", 6: tricky, 7: "x" * 300_000, 8: "\r\n\r\n"}
    rows = [(i, f"http://h/{i} a\r\nb" if i != 5 else None, t) for i, t in htmls.items()] + [(2, "http://again", tricky), (None, "u", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.archived_pages(spark, str(tmp_path)).collect()
    first = {"<p>a</p>": 1, tricky: 2, "": 4}
    want = []
    for n, (i, _, t) in enumerate(rows):
        data = (t or "").encode()
        new = first.get(t or "", i) == i and n < len(htmls)
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if new else "revisit", None if new else first[t or ""]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)

    warc.write_archives(pages, str(tmp_path / "all"), least_bytes=100)
    rows = warc.captures(warc.read_archives(spark, str(tmp_path / "all"))).collect()
    assert len(rows) == 10 and all(r.request.type == "request" and r.response.type == "response" for r in rows)
    payloads = {r.metadata.fields: bytes(r.response.payload).decode() for r in rows}
    assert payloads["page-id: 2\r\n"] == tricky and payloads["page-id: 7\r\n"] == htmls[7]


def test_cut_off_archives_are_noticed(spark, tmp_path):
    with pytest.raises(ValueError):
        list(warc.parse(io.BytesIO(b"WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")))
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, str(tmp_path / "none"))
    assert warc.captures(warc.read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    draw = random.Random(3)
    pages = [(i, "http://h", "%x" % draw.getrandbits(8 * size)) for i, size in enumerate([2_000] * 60 + [90_000])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x")).withColumn("row", F.lit(1))
    warc.write_archives(df, str(tmp_path / "small"), archive_bytes=20_000)
    files = [file.read_bytes() for file in (tmp_path / "small").glob("part-*") if file.stat().st_size]
    assert len(files) > 5 and sorted(map(len, files))[-2] < 25_000
    for data in files:
        # Each record can be unpacked on its own.
        member = data[data.rindex(b"\x1f\x8b\x08", 0, -len(warc.END)):]
        assert data.endswith(warc.END) and gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: metadata")
    rows = warc.captures(warc.read_archives(spark, str(tmp_path / "small"))).collect()
    assert sorted(bytes(r.response.payload).decode() for r in rows) == sorted(html for _, _, html in pages)
