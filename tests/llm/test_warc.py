"""Pages written to the chunk table and read back."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import warc

SCHEMA = "page_id long, url string, html string, sha1 string, n_bytes int"


def test_round_trip(spark):
    big = "é<p>" * 400_000
    pages = [(1, "u1", "same"), (2, None, "same"), (3, "a: b\r\nc", None), (4, "u4", ""), (5, "u5", big), (6, "u6", big),
             (7, "u7", "own\r\n\r\npage"), (None, "u", "same"), (None, "u", "only null id"), (2, None, "same"),
             (2**60 + 1, "u", "\r\n\r\n")]
    docs = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).repartition(3)
    chunks = warc.write_records(docs)
    got = sorted(map(tuple, warc.read_records(chunks).drop("url").collect()), key=str)
    last = {}
    for page, _, html in pages:
        last[html or ""] = max((x for x in (last.get(html or ""), page) if x is not None), default=None)
    want = []
    for page, _, html in pages:
        body, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        same = page == first
        want.append((page, len(body), digest, "response" if same else "revisit", None if same else first))
    assert got == sorted(want, key=str)
    # all but the long page, and every revisit, are one row each
    sizes = [r["count"] for r in chunks.groupBy("record").count().collect()]
    assert sorted(sizes)[:-1] == [1] * (len(pages) - 1) and max(sizes) > 4
    assert {r.record_type for r in warc.read_records(warc.write_records(docs, min_revisit_bytes=5)).where(
        "payload_bytes < 5").collect()} == {"response"}
    for damaged in (F.length("data") > 100_000, (F.col("chunk") == 0) & F.col("last")):  # in a long record, in a short one
        data = F.when(damaged, F.concat("data", F.lit(b"x"))).otherwise(F.col("data"))
        with pytest.raises(Exception, match="damaged"):
            warc.read_records(chunks.withColumn("data", data)).collect()


def test_no_pages(spark):
    assert warc.read_records(warc.write_records(spark.createDataFrame([], SCHEMA))).count() == 0
