"""Web archive records kept as a table of chunks.

Each row holds one chunk of one record: its bytes and the payload's SHA-1 up
to and including that chunk.  The ``data`` of a record in chunk order is one
WARC/1.1 record, so the rows written out one after the other are a WARC file.
Writer and reader handle one chunk at a time, however large a payload is, and
any store that Spark writes tables to can hold the archive.  A record that fits
one chunk is one row, which is read where it lies; only the rows of longer
records are brought together.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

CHUNK_CHARS = 1 << 18
BATCH_BYTES = 1 << 24
CHUNKS = "record string, chunk int, last boolean, data binary, payload_sha1 binary"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")
CAPTURED = "1970-01-01T00:00:00Z"
END = b"\r\n\r\n"  # of headers and of a record


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _name(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record_chunks(page_id: int | None, url: str | None, html: str, n_bytes: int, sha1: str, refers_to: int | None,
                  captured: str) -> Iterator[tuple[int, bool, bytes, bytes]]:
    """(chunk number, whether it is the last, bytes, payload SHA-1 so far) of one page's record.

    Without ``refers_to`` it is a response that holds the payload, else a
    revisit that names the response with an equal one.
    """
    digest = base32(bytes.fromhex(sha1))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_name(page_id, digest)}", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_name(refers_to, digest)}"]
        html = ""
    head += [f"Content-Length: {len(http) + (n_bytes if refers_to is None else 0)}", "", ""]
    done, before = hashlib.sha1(), "\r\n".join(head).encode() + http
    starts = range(0, max(len(html), 1), CHUNK_CHARS)
    for i, start in enumerate(starts):
        piece, last = html[start:start + CHUNK_CHARS].encode(), i == len(starts) - 1
        done.update(piece)
        yield i, last, before + piece + (END if last else b""), done.digest()
        before = b""


def write_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit_bytes: int = 0, captured: str = CAPTURED) -> DataFrame:
    """The stored chunk table with a record for every row of ``pages``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page id is the response; the others revisit it.  A NULL
    payload is empty.  A NULL page id is never the largest unless there is no
    other; rows that repeat the largest id are responses too.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("html"),
                        F.octet_length(body).cast("long").alias("n_bytes"), F.sha1(body).alias("sha1"))
    # only payloads that occur again; where they are few, the pages stay where they are
    first = stored(rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-responses")
    again = F.col("first").isNotNull() & (F.col("n_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    planned = rows.join(first, "sha1", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", F.when(~again, F.col("html")).alias("html"), "n_bytes", "sha1", F.when(again, F.col("first")).cast("string").alias("refers_to"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, columns = [], 0, ["record", "chunk", "last", "data", "payload_sha1"]
        for batch in batches:
            for page, link, text, n_bytes, sha1, refers_to in batch.itertuples(index=False):
                record = uuid.uuid4().hex
                ids = [None if x is None else int(x) for x in (page, refers_to)]
                for chunk, last, data, so_far in record_chunks(ids[0], link, text or "", n_bytes, sha1, ids[1], captured):
                    held.append((record, chunk, last, data, so_far))
                    size += len(data)
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
        yield pd.DataFrame(held, columns=columns)

    return stored(planned.mapInPandas(run, CHUNKS), "warc-chunks")


def read_records(chunks: DataFrame) -> DataFrame:
    """What each record of a chunk table says of its page.

    Payloads are hashed again chunk by chunk; a record whose bytes disagree
    with the digests it carries, or with its lengths, fails the read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields, sha1, left = {}, hashlib.sha1(), 0
        for batch in batches:
            rows = []
            for record, chunk, last, data, so_far in batch.itertuples(index=False):
                if chunk == 0:
                    warc, http, data = bytes(data).split(END, 2)
                    fields = dict(line.split(": ", 1) for line in (warc + b"\r\n" + http).decode().split("\r\n") if ": " in line)
                    sha1, left = hashlib.sha1(), int(warc.rsplit(b"Content-Length: ", 1)[1]) - len(http) - len(END)
                payload = data.removesuffix(END) if last else data
                sha1.update(payload)
                left -= len(payload)
                digest, named = sha1.digest(), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if digest != bytes(so_far) or last and (left or fields["WARC-Type"] == "response" and base32(digest) != named):
                    raise ValueError(f"record {record}: chunk {chunk} is damaged")
                if last:
                    ids = [fields.get(k, ":::").split(":")[2] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append((ids[0] or None, fields["WARC-Target-URI"], int(fields["Content-Length"]), named,
                                 fields["WARC-Type"], ids[1] or None))
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"])

    single = (F.col("chunk") == 0) & F.col("last")
    longer = chunks.where(~single).repartition("record").sortWithinPartitions("record", "chunk")
    text_ids = RECORDS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    read = chunks.where(single).mapInPandas(run, text_ids).unionByName(longer.mapInPandas(run, text_ids))
    return read.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back."""
    return read_records(write_records(spark.read.parquet(f"{folder}/pages.parquet"))).drop("url")
