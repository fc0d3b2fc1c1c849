"""Approximate nearest neighbours with a forest of hash prefixes.

A vector's hash string in a tree has one bit for each of 32 random planes: the
side it lies on.  A tree is simply the sorted array of its strings.  A query
descends to the longest prefix that it shares with any entry in any tree; then
all trees ascend together, one bit at a time, until the entries under their
prefixes are enough candidates, whose distances are then measured.

The index is cut into blocks of a few thousand vectors, each a forest of its
own, and every query asks every block: the queries pass by a block in batches.  A
share of each block is looked at, so recall does not fall as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

TREES, BITS = 64, 32
BLOCK_ROWS = 8192
CANDIDATES = 4096  # entries met in all trees of one block, repeats included
QUERY_STEP = 100


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        self.centre, self.planes, self.size = vectors.mean(axis=0), planes, len(vectors)
        strings = self._strings(vectors)
        self.order = strings.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """One 32-bit string per vector and tree."""
        parts = []
        for start in range(0, len(vectors), 1024):
            sides = (vectors[start:start + 1024] - self.centre) @ self.planes > 0
            parts.append(np.packbits(sides.reshape(-1, TREES, BITS), axis=2).view(">u4")[..., 0].astype(np.int64))
        return np.concatenate(parts)

    def candidates(self, queries: np.ndarray, enough: int = CANDIDATES) -> list[np.ndarray]:
        """For each query, the entries under the longest common prefix length at
        which all trees together hold ``enough`` entries."""
        strings = self._strings(queries)
        begin, end = np.zeros((2, *strings.shape), dtype=np.int64)
        open_rows = np.arange(len(queries))
        for free in range(BITS + 1):  # bits given up by the ascent so far
            low = strings[open_rows] >> free << free
            for tree in range(TREES):
                column = self.sorted[:, tree]
                begin[open_rows, tree] = np.searchsorted(column, low[:, tree])
                end[open_rows, tree] = np.searchsorted(column, low[:, tree] + (1 << free))
            held = (end[open_rows] - begin[open_rows]).sum(axis=1)
            open_rows = open_rows[held < min(enough, self.size * TREES)]
            if not len(open_rows):
                break
        return [np.unique(np.concatenate([self.order[a:b, tree] for tree, (a, b) in enumerate(zip(*ends))]))
                for ends in zip(begin, end)]


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of each block for each query.

    Rows come by block: first its vectors, then, ``asked``, the queries."""
    block, held, forest = None, [], None
    for batch in batches:
        found = []
        for (size, number, asked), rows in batch.groupby(["size", "block", "asked"], sort=True):
            if (size, number) != block:
                block, held, forest = (size, number), [], None
            if not asked:
                held.append(rows)
            elif held:
                if forest is None:
                    ids = np.concatenate([part["vec_id"].to_numpy(np.int64) for part in held])
                    vectors = np.concatenate([np.stack(part["vec"]) for part in held])
                    forest = Forest(vectors)
                queries = np.stack(rows["vec"])
                for own, query, near in zip(rows["vec_id"].to_numpy(np.int64), queries, forest.candidates(queries)):
                    near = near[ids[near] != own]
                    score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    found += zip([own] * len(best), ids[near[best]], score[best])
        yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vec`` (doubles) of rows with an id and a vector that is
    finite throughout and not zero; repeated rows once."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).cast("array<double>").alias("vec"))
    sound = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & sound & F.exists("vec", lambda x: x != 0)).distinct()


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of the ``k`` nearest found.

    Both inputs come from ``usable_vectors``.  A query's own id is no
    neighbour, ties go to the smaller id, and vectors meet only those of their
    own length.  Of equal vectors only the k + 1 smallest ids can be among the
    nearest, so only those are indexed.
    """
    equal = Window.partitionBy("vec").orderBy("vec_id")
    distinct = stored(index.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n"),
                      "neighbour-index")
    blocks = distinct.count() // BLOCK_ROWS + 1
    columns = ["vec_id", "vec", F.size("vec").alias("size")]
    held = distinct.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"))
    asked = queries.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asked"))
    by_block = held.unionByName(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asked")
    found = by_block.mapInPandas(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest of all embeddings for those whose id is divisible by 100."""
    rows = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
