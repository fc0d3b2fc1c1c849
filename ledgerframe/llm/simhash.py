"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are searched in shards.  Cut into r + 1 parts, two fingerprints that
differ in at most r bits agree in one part, so every fingerprint joins one shard
for each of its parts.  A shard of more than `SHARD` fingerprints is divided again
by the same rule, over the bits in which its members may still differ; no link is
lost on the way.  Copies count once.
Each shard's fingerprints form a BK-tree: children hang from their parent by
their Hamming distance to it, so a search from distance d follows only the
edges d-r to d+r.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored
from .words import LAST_ID

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
PIECE = 1 << 16
SHARD = 1 << 14  # fingerprints in one tree


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: bit i is set if over half of the shingles'
    hashes have it.  A-Z count as a-z; a text shorter than a shingle is one
    shingle; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), PIECE):
        part = hashes[start:start + PIECE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """Distinct 64-bit integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of stored values at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found

    def add(self, value: int) -> None:
        """Hang a value that is not yet stored below its place."""
        node, place = 0, len(self.values)
        while place:
            edge = (self.values[node] ^ value).bit_count()
            if edge not in self.children[node]:
                self.children[node][edge] = place
                break
            node = self.children[node][edge]
        self.values.append(value)
        self.children.append({})


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join everything within ``radius`` in one shard, without rings:
    a pair already joined through others adds no link."""
    tree, group, links = BKTree(), [], []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for value in map(int, values):
        place = len(group)
        group.append(place)
        for near in tree.within(value, radius):
            if (other := root(near)) != root(place):
                group[other] = root(place)
                links.append((value, tree.values[near]))
        tree.add(value)
    return links


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """For every row its ``doc_id`` (a NULL one as ``LAST_ID``), ``text_hash``
    and ``fp``, the fingerprint as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield batch[["doc_id", "text_hash"]].assign(fp=fps)

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "doc_id long, text_hash long, fp long")


def split_mask(mask: int, radius: int) -> list[int]:
    """``mask`` widened by each of ``radius`` + 1 equal parts of the bits outside it."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    cuts = [i * len(free) // (radius + 1) for i in range(radius + 2)]
    return [mask | sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def near_links(fps: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints at most ``radius``
    bits apart, enough of them to connect all such pairs."""
    rows, masks = fps.select("fp", F.lit(0).cast("long").alias("mask")), [0]
    searched = []
    while masks:
        parts = {mask: split_mask(mask, radius) for mask in masks}
        table = F.create_map(*[F.lit(x) for mask, cut in parts.items() for x in (_signed(mask), F.array(*map(F.lit, map(_signed, cut))))])
        rows = stored(rows.select("fp", F.explode(table[F.col("mask")]).alias("mask")).withColumn(
            "shard", F.col("fp").bitwiseAND(F.col("mask"))), "fingerprint-shards")
        # a shard whose members share all but a few bits cannot be crowded, so this ends
        masks = sorted({m for cut in parts.values() for m in cut if 2 ** (64 - m.bit_count()) > SHARD})
        crowded = stored(rows.where(F.col("mask").isin(list(map(_signed, masks)))).groupBy("mask", "shard").count().where(
            F.col("count") > SHARD).drop("count"), "crowded-shards")
        if crowded.isEmpty():
            searched.append(rows)
            break
        searched.append(rows.join(crowded, ["mask", "shard"], "left_anti").select("fp", "mask", "shard"))
        rows = rows.join(crowded, ["mask", "shard"], "left_semi").select("fp", "mask")
        masks = [m & (2**64 - 1) for m, in crowded.select("mask").distinct().collect()]  # at most one per part
    shards = reduce(DataFrame.unionByName, searched).select("mask", "shard", "fp")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, 3), dtype=np.int64)
        for batch in _with_end(batches):
            rows = held if batch is None else np.vstack([held, batch[["mask", "shard", "fp"]].to_numpy(np.int64)])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            ends = np.append(cuts, len(rows)) if batch is None else cuts
            starts = np.append(0, ends)[:-1]
            links = []
            for i in np.flatnonzero(ends - starts > 1):
                links += shard_links(np.unique(rows[starts[i]:ends[i], 2]).view(np.uint64), radius)
            held = rows[ends[-1]:] if len(ends) else rows
            yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    by_shard = shards.repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return by_shard.mapInPandas(run, "a long, b long")


def _with_end(batches: Iterator) -> Iterator:
    """The batches, then None: the last shard is complete."""
    yield from batches
    yield None


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """The rows of ``fingerprints`` with the ``first`` (doc_id, text_hash) of their group."""
    rows = stored(fingerprints(docs, doc_id, text, shingle), "simhash-fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")),
                      "simhash-distinct")
    parts = connected_components(near_links(distinct, radius), "a", "b")
    placed = distinct.join(parts, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("_fp"), "first", F.coalesce("component", "fp").alias("component"))
    first = placed.groupBy("component").agg(F.min("first").alias("first"))
    by_fp = placed.drop("first").join(first, "component").select("_fp", "first")
    return rows.join(by_fp, F.col("fp") == F.col("_fp")).drop("_fp")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                radius: int = MAX_DISTANCE) -> DataFrame:
    """Each document row's ``doc_id``, ``fp`` and ``component_id``: the smallest
    id reachable over fingerprints at most ``radius`` bits apart.

    A NULL or empty text has fingerprint 0 and is linked like any other.  A
    NULL id counts as larger than all others.
    """
    known = [F.nullif(c, F.lit(LAST_ID)).alias(name) for c, name in
             ((F.col("doc_id"), "doc_id"), (F.col("first.doc_id"), "component_id"))]
    return _grouped(docs, doc_id, text, shingle, radius).select(known[0], "fp", known[1])


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                     radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest
    id, then text hash.  Of rows equal in both, one stays."""
    stay = _grouped(docs, doc_id, text, shingle, radius).select("first.*").distinct().select(
        F.col("doc_id").alias("_stay_id"), F.col("text_hash").alias("_stay_text"))
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("_id"),
                       F.xxhash64(F.col(text)).alias("_text"))
    kept = rows.join(stay, (F.col("_id") == F.col("_stay_id")) & (F.col("_text") == F.col("_stay_text")), "left_semi")
    return kept.dropDuplicates(["_id", "_text"]).select("_row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
