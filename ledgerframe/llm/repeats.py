"""Removing long passages that an earlier document already has.

A passage repeats if `WINDOW` words in a row also stand in a document with a
smaller id.  Comparing all windows would move every word many times, so the
search starts from seeds:

1. Seed.  Each window picks the `SEED_WORDS`-word run with the smallest hash in
   it as its anchor.  Equal windows pick equal anchors, and neighbouring
   windows mostly share one, so there is one anchor for about twenty words.
   Documents meet only where they share an anchor.
2. Extend.  An anchor's stretch reaches as far left and right as the windows
   that picked it.  Where the whole stretch equals that of an earlier document,
   it repeats, and the copies need no more work.  Where only the anchor does,
   a passage begins or ends there: the windows around it are compared one by
   one, for the first document with each stretch only.
3. Keep maximal repeats.  What was found overlaps; each document's finds merge
   into the longest runs of repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import LAST_ID

WINDOW, SEED_WORDS = 50, 8
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


class Hashed:
    """Hashes of word runs of one text."""

    def __init__(self, words: list[bytes]) -> None:
        self.n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        powers = np.full(self.n + 1, BASE)
        powers[0] = 1
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(powers)[:-1], dtype=np.uint64))
        powers[1:] = UNBASE
        self.back = np.cumprod(powers)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run of words; it depends on the words alone."""
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        return ((mixed ^ mixed >> np.uint64(31)) * BASE).view(np.int64)

    def anchors(self) -> np.ndarray:
        """Where the anchor of each window starts."""
        at = np.arange(self.n - SEED_WORDS + 1)
        seeds = np.lib.stride_tricks.sliding_window_view(self.runs(at, at + SEED_WORDS), WINDOW - SEED_WORDS + 1)
        return np.concatenate([seeds[i:i + 65536].argmin(axis=1) for i in range(0, len(seeds), 65536)]) + at[:len(seeds)]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with its stretch: the windows first..last picked it."""
    for batch in batches:
        parts = []
        ids, hashed = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
        for doc, text_hash, text in zip(ids, hashed, batch.column("text")):
            words = (text.as_py() or "").encode().split()
            if len(words) < WINDOW:
                continue
            run = Hashed(words)
            picked = run.anchors()
            first = np.flatnonzero(np.append(True, picked[1:] != picked[:-1]))
            last = np.append(first[1:], len(picked)) - 1
            seed = picked[first]
            parts.append(np.stack([np.full(len(first), doc), np.full(len(first), text_hash), run.runs(seed, seed + SEED_WORDS),
                                   run.runs(first, last + WINDOW), first, last]))
        rows = np.concatenate(parts, axis=1) if parts else np.empty((6, 0), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:4]), *(pa.array(x.astype(np.int32)) for x in rows[4:])],
                                         ["doc_id", "text_hash", "anchor", "stretch", "first", "last"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each window in the ranges listed beside a text."""
    for batch in batches:
        parts = []
        ids, hashed = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
        for doc, text_hash, text, ranges in zip(ids, hashed, batch.column("text"), batch.column("ranges")):
            run = Hashed(text.as_py().encode().split())
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges.as_py()])
            parts.append(np.stack([np.full(len(at), doc), np.full(len(at), text_hash), run.runs(at, at + WINDOW), at]))
        rows = np.concatenate(parts, axis=1) if parts else np.empty((4, 0), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:3]), pa.array(rows[3].astype(np.int32))],
                                         ["doc_id", "text_hash", "window", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words under their listed windows."""
    for batch in batches:
        kept, counts, spans = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            words = (text.as_py() or "").encode().split()
            merged: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"]) for r in ranges.as_py() or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last + WINDOW)
                else:
                    merged.append([first, last + WINDOW])
            counts.append(len(words))
            for start, end in reversed(merged):
                del words[start:end]
            kept.append(b" ".join(words).decode())
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(kept, pa.string()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["doc_id", "n_words", "kept", "removed"])


def _ranges(finds: DataFrame) -> DataFrame:
    """One row per text, with all its ranges; a text bounds their number."""
    return finds.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"))


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """Per text of ``rows`` (doc_id, text_hash, text), the ``ranges`` of window
    starts whose words also start a window in a document with a smaller id."""
    place = "doc_id long, text_hash long"
    anchors = stored(rows.mapInArrow(
        _anchor_rows, f"{place}, anchor long, stretch long, first int, last int"), "repeat-anchors")
    # Each grouped table is stored before it is joined: a join straight after the
    # grouping could not split a key that very many documents share.
    seeds = stored(anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"),
        (F.min("stretch") != F.max("stretch")).alias("differs")).where("lo < hi").select("anchor", "differs"),
        "repeat-shared")
    met = stored(anchors.join(seeds, "anchor").drop("anchor"), "repeat-seeds")
    owners = stored(met.groupBy("stretch").agg(F.min("doc_id").alias("owner")), "repeat-owners")
    owned = stored(met.join(owners, "stretch").drop("stretch"), "repeat-stretches")
    edges = _ranges(owned.where("differs and doc_id = owner"))
    windows = stored(rows.join(edges, (F.col("doc_id") == F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))).select(
        "doc_id", "text_hash", "text", "ranges").mapInArrow(_window_rows, f"{place}, window long, first int"),
        "repeat-windows")
    first = stored(windows.groupBy("window").agg(F.min("doc_id").alias("owner")), "repeat-firsts")
    later = windows.join(first, "window").where("doc_id > owner").select("doc_id", "text_hash", "first", F.col("first").alias("last"))
    return _ranges(owned.where("doc_id > owner").select("doc_id", "text_hash", "first", "last").unionByName(later))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document row, the words it keeps.

    ``n_words``, ``kept`` (the words left, joined by single spaces) and
    ``removed`` (runs of word positions, end exclusive).  Repeats are judged on
    the texts as given, not on what is left of them.  A NULL text has no words;
    a NULL id counts as larger than all others.  Repeated rows with one id do
    not empty each other.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    found = repeated_ranges(rows)
    cut = rows.join(found, (F.col("doc_id") == F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_words long, kept string, removed array<struct<start:int,end:int>>")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words earlier documents already have, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
