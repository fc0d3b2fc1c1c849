"""Joining documents whose sets of word n-grams overlap, by T-occurrence search.

Two documents link if their shingle sets have a Jaccard similarity of at least
80 %.  Each then holds at least 80 % of the other's shingles, so a text's
partners stand at least T times in the inverted lists of its shingles.

1. Equal sets are one class; only different sets are compared.
2. A set with more than 20 % of shingles that no other set has cannot link.
   A third of all shingles shows this for most sets; the rest are counted in full.
3. The sets left meet through their rarest shared shingles: of those, linked
   sets have one in common among the first `shared - T + 1`.  Sets joined through
   such shingles make up a family.
4. A family is searched in one task: short inverted lists are merged and their
   entries counted, long ones are only probed for the candidates that remain
   (DivideSkip).  A large family's lists are split into blocks, each asked for all
   of its sets.  Candidates already joined to the set are skipped, so a group of
   near copies gives one link per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored
from .words import LAST_ID

SHINGLE_WORDS, PERCENT = 5, 80
SAMPLE = 3  # one shingle in so many is counted first
BLOCK_SHINGLES = 1 << 22  # in one task's inverted lists
MARKS = 1 << 24  # bits of the map that finds documents before their texts move


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.  A-Z count as a-z; a text
    shorter than a shingle is one shingle; no words give none."""
    found = (text or "").encode().lower().split()
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found] if found else []
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(run)) for run in runs), np.uint64)).view(np.int64)


def needed(n: int | np.ndarray) -> int | np.ndarray:
    """T: the fewest shingles that a set of ``n`` shares with a partner."""
    return -(-n * PERCENT // 100)


def _sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document row ``doc_id``, ``text_hash``, ``n`` (shingles), ``key`` (a hash of the set) and ``sample``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, samples = [], [], []
            for body in batch.column("text"):
                found = shingle_set(body.as_py())
                sizes.append(len(found))
                keys.append(xxhash.xxh64_intdigest(found.tobytes()))
                samples.append(found[found % SAMPLE == 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(keys, dtype=np.uint64).view(np.int64)), pa.array(samples, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n", "key", "sample"])

    return _rows(docs, doc_id, text).mapInArrow(run, "doc_id long, text_hash long, n long, key long, sample array<long>")


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))


def _without_loners(sets: DataFrame, shingles: str) -> DataFrame:
    """The ``key`` of each of ``sets`` (key, n, and an array of shingles) but those with too many shingles to themselves.

    Stored, so that few keys are broadcast and the sets stay where they are."""
    alone = sets.select("key", F.explode(shingles).alias("s")).groupBy("s").agg(
        F.min("key").alias("_key"), F.max("key").alias("last")).where("_key = last").groupBy("_key").agg(F.count("*").alias("alone"))
    few = (100 * F.coalesce("alone", F.lit(0)) <= (100 - PERCENT) * F.col("n"))
    keys = sets.select("key", "n").distinct()
    return stored(keys.join(alone, F.col("key") == F.col("_key"), "left").where(few).select("key"), "shingle-kept")


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_hash, text) without most of those that are not ``wanted`` (_id, _text).

    Each wanted row sets one of `MARKS` bits.  The bits are broadcast, however many rows
    are wanted, so other texts stay where they are; a few of them share a bit and are kept."""
    mark = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(MARKS))
    bits = wanted.select(mark("_id", "_text").alias("mark")).groupBy(F.expr("mark div 64").alias("_slot")).agg(
        F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("_bits"))
    found = rows.withColumn("_mark", mark("doc_id", "text_hash")).join(F.broadcast(bits), F.expr("_mark div 64 = _slot"))
    return found.where(F.getbit("_bits", F.col("_mark") % 64) == 1).select(rows.columns)


def _full_sets(docs: DataFrame, classes: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``key``, ``n`` and all ``shingles`` of each of ``classes`` (key, n, first), read from its first document, once per copy of that row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(body.as_py()) for body in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                                             ["key", "n", "shingles"])

    first = classes.select("key", "n", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_text"))
    rows = _marked(_rows(docs, doc_id, text), first).join(first, (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_text")))
    return rows.select("key", "n", "text").mapInArrow(run, "key long, n long, shingles array<long>")


def _families(sets: DataFrame) -> DataFrame:
    """``key`` and ``family`` of sets that share one of their rarest shingles with another set."""
    rows = sets.select("key", "n", F.explode("shingles").alias("s"))
    held = stored(rows.groupBy("s").agg(F.count("*").alias("held")).where("held > 1"), "shingle-counts")
    shared = rows.join(held, "s").groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("held", "s"))).alias("shared"))
    first = F.size("shared") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1
    rare = stored(shared.where(first > 0).select("key", F.explode(F.slice("shared", 1, first)).alias("x")).select("key", "x.s"),
                  "rare-shingles")
    hubs = stored(rare.groupBy("s").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last").drop("last"),
                  "rare-hubs")
    return connected_components(rare.join(hubs, "s").select("key", "hub").distinct(), "key", "hub").select(
        F.col("node").alias("key"), F.col("component").alias("family"))


class Lists:
    """Inverted lists over some sets, which may be joined to each other."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        entries, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(entries, kind="stable")
        entries, self.owner = entries[order], owner[order]
        starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        self.shingles, self.bounds = entries[starts], np.append(starts, len(entries))

    def partners(self, asked: np.ndarray, groups: np.ndarray, limit: int | None = None) -> Iterator[int]:
        """One partner of ``asked`` in each group of the first ``limit`` sets that has any."""
        at = np.minimum(np.searchsorted(self.shingles, asked), len(self.shingles) - 1)
        at = at[self.shingles[at] == asked]
        at = at[np.argsort(self.bounds[at + 1] - self.bounds[at], kind="stable")]
        least = int(needed(len(asked)))
        if len(at) < least:
            return
        # the longest lists are left out of the merge: a partner missing from all of them still occurs often enough
        short = len(at) - int(least / (1 + 0.1 * np.log2(1 + self.bounds[at[-1] + 1] - self.bounds[at[-1]])))
        short = max(short, len(at) - least + 1)
        merged = np.concatenate([self.owner[self.bounds[i]:self.bounds[i + 1]] for i in at[:short]])
        counts = np.bincount(merged, minlength=len(self.sizes))
        near = np.flatnonzero((counts >= max(1, least - (len(at) - short))) & (needed(self.sizes) <= len(asked)))
        near = near[(near < (len(self.sizes) if limit is None else limit)) & (least <= self.sizes[near])]
        near = near[np.argsort(-counts[near], kind="stable")]
        step = 1
        while len(near):
            tried, near = near[:step], near[step:]
            both = counts[tried]
            for i in at[short:]:
                row = self.owner[self.bounds[i]:self.bounds[i + 1]]
                place = np.minimum(np.searchsorted(row, tried), len(row) - 1)
                both = both + (row[place] == tried)
            linked = tried[100 * both >= PERCENT * (len(asked) + self.sizes[tried] - both)]
            step *= 4
            if len(linked):
                _, one = np.unique(groups[linked], return_index=True)
                yield from map(int, linked[one])
                near, step = near[~np.isin(groups[near], groups[linked])], 1


def block_links(inside: list[tuple[int, np.ndarray]], outside: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links that join all partners among the ``inside`` sets, and those ``outside`` to them."""
    lists, groups = Lists([s for _, s in inside]), np.arange(len(inside))
    for i, (key, shingles) in enumerate(inside):
        for near in lists.partners(shingles, groups, i):
            yield key, inside[near][0]
            groups[groups == groups[near]] = i
    for key, shingles in outside:
        for near in lists.partners(shingles, groups):
            yield key, inside[near][0]


def set_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different sets (key, n, shingles), enough to connect all partners."""
    families = stored(_families(sets), "shingle-families")
    members = sets.select("key", "n").join(families, "key")
    blocks = members.groupBy("family").agg((F.sum("n") / BLOCK_SHINGLES).cast("int").alias("more"))
    # placed by key alone, so that the sets themselves move once
    placed = stored(members.join(blocks, "family").select("key", "family", "more"), "family-places")
    home = F.pmod(F.xxhash64("key"), F.col("more") + 1)
    dealt = sets.join(placed, "key").select(
        "family", "key", "shingles", home.alias("home"), F.explode(F.sequence(F.lit(0), "more")).alias("block")).select(
        "family", "block", (F.col("home") != F.col("block")).alias("outside"), "key", "shingles")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        row = next(rows, None)
        while row is not None:
            block = row[:2]

            def of_block(outside: bool) -> Iterator[tuple[int, np.ndarray]]:
                nonlocal row
                while row is not None and row[:2] == block and row[2] == outside:
                    yield row[3], np.asarray(row[4])
                    row = next(rows, None)

            inside, outside = list(of_block(False)), of_block(True)
            links = list(block_links(inside, outside)) if inside else []
            for _ in outside:  # chance may leave a block without lists of its own
                pass
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    by_block = dealt.repartition("family", "block").sortWithinPartitions("family", "block", "outside")
    return by_block.mapInPandas(run, "a long, b long")


def overlap_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document row's ``doc_id``, ``n_shingles`` and ``component_id``: the smallest
    id reachable over links between shingle sets.

    A NULL or empty text has no shingles and is linked with nothing, a copy of
    itself included.  A NULL id counts as larger than all others.  Repeated rows
    link like any other copies.
    """
    sets = stored(_sets(docs, doc_id, text), "shingle-sets")
    classes = stored(sets.where("n > 0").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n").alias("n")), "shingle-classes")
    kept = _without_loners(sets.where("n > 0").select("key", "n", "sample"), "sample")
    chosen = stored(classes.join(kept, "key"), "shingle-chosen")
    whole = stored(_full_sets(docs, chosen, doc_id, text), "shingle-wholes")
    if whole.count() > chosen.count():  # rows repeated whole give their set again
        whole = stored(whole.dropDuplicates(["key"]), "shingle-wholes")
    parts = connected_components(set_links(whole.join(_without_loners(whole, "shingles"), "key")), "a", "b")
    placed = classes.join(parts, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias("_key"), F.col("first.doc_id").alias("first"), F.coalesce("component", "key").alias("component"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_key = placed.join(first, "component").select("_key", "component_id")
    return sets.drop("sample").join(by_key, (F.col("key") == F.col("_key")) & (F.col("n") > 0), "left").select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(LAST_ID)).alias("component_id"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and overlap group of every document."""
    return overlap_groups(spark.read.parquet(f"{folder}/documents.parquet"))
