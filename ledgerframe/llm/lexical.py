"""Ranked lexical search: the best documents for each of a set of query texts.

A query's words decide its ranking, so a document matters only through its bag:
how often it holds each word that some query asks for, and its length.

1. Restrict: one pass over the texts reduces each document to its bag.
2. Deduplicate: documents with the same bag and length factor are one class.
   Classes are found by a hash of the bag and verified on the bag itself.  Of a
   class only the `k` smallest ids can be among the best `k`.
3. Score each class once for all queries, and keep each task's best.
4. Expand the best classes to their documents by ascending id.

Queries are taken in blocks of bounded text, so their words always fit a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import LAST_ID

BLOCK_BYTES = 1 << 25  # of query text looked up at once
CELLS = 1 << 20  # scores held at once
# Letters, digits and all characters beyond ASCII make up terms; A-Z count as a-z.
FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))

# The 10 best documents of each item, for a table `documents` and a table `benchmark` with distinct item ids.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS len FROM lengths),
factors AS (SELECT doc_id, 25 + (75 * n * docs) // len AS m FROM lengths, total),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, total GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL HAVING sum(w) > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Queries:
    """The terms of a block of queries, and which queries ask for each."""

    def __init__(self, texts: list[str | None]) -> None:
        self.number: dict[bytes, int] = {}
        asked = [Counter(self.number.setdefault(t, len(self.number)) for t in terms(text)) for text in texts]
        rows = np.array([(t, q, n) for q, bag in enumerate(asked) for t, n in bag.items()], dtype=np.int64).reshape(-1, 3)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        self.queries, self.repeats, self.size = rows[:, 1], rows[:, 2], len(texts)
        self.starts = np.searchsorted(rows[:, 0], np.arange(len(self.number) + 1))
        self.weights = np.zeros(len(self.number), dtype=np.int64)

    def weigh(self, held_by: np.ndarray, docs: int) -> None:
        """Set each term's weight from the number of documents that hold it."""
        self.weights = np.floor(1000 * np.log((2 * docs + 2) / (2 * held_by + 1))).astype(np.int64)

    def scores(self, sizes: np.ndarray, bags: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores (class, query) of classes whose ``bags`` (term, count) follow each other."""
        row, term, tf = np.repeat(np.arange(len(sizes)), sizes), bags[:, 0].astype(np.int64), bags[:, 1].astype(np.int64)
        worth = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
        asked = self.starts[term + 1] - self.starts[term]
        at = np.arange(asked.sum()) + np.repeat(self.starts[term] - np.cumsum(asked) + asked, asked)
        out = np.zeros(len(sizes) * self.size, dtype=np.int64)
        np.add.at(out, np.repeat(row * self.size, asked) + self.queries[at], np.repeat(worth, asked) * self.repeats[at])
        return out.reshape(len(sizes), self.size)


def term_bags(docs: DataFrame, queries: Queries, doc_id: str, text: str) -> DataFrame:
    """Per document row ``doc_id``, ``n`` (all its terms) and ``bag``: (term number,
    count) of the terms that queries ask for, as 32-bit integers in term order."""
    numbers = queries.number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.get
        for batch in batches:
            sizes, bags = [], []
            for body in batch.column(1):
                found = terms(body.as_py())
                sizes.append(len(found))
                known = np.array([t for t in map(number, found) if t is not None], dtype=np.int32)
                bags.append(np.stack(np.unique(known, return_counts=True), axis=1).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, bag binary")


def count_holders(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; one row per term and task is sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, 2)
            held += np.bincount(found[:, 0], minlength=n_terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "n"])

    held = np.zeros(n_terms, dtype=np.int64)
    found = bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return held


def _best(query: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best: highest score, then smallest first id."""
    order = np.lexsort((first, -score, query))
    starts = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1]))[:len(order)]
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def best_classes(classes: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Every task's ``k`` best classes (m, bag, members) per query: ``query``, ``score``, ``members``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, step = queries, max(1, CELLS // max(1, queries.size))
        query, score, first = np.zeros((3, 0), dtype=np.int64)
        members: list[list[int]] = []
        floor = np.ones(q.size, dtype=np.int64)  # a lower score cannot be among the best
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                held, bags = part.column(2).to_pylist(), part.column(1).to_pylist()
                scores = q.scores(np.array([len(b) // 8 for b in bags]),
                                  np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2), part.column(0).to_numpy())
                row, column = np.nonzero(scores >= floor)
                smallest = np.array([ids[0] for ids in held], dtype=np.int64)
                query, score = np.append(query, column), np.append(score, scores[row, column])
                first = np.append(first, smallest[row])
                members += [held[r] for r in row]
                stay = _best(query, score, first, k)
                query, score, first, members = query[stay], score[stay], first[stay], [members[i] for i in stay]
                full = np.bincount(query, minlength=q.size) == k
                last = np.full(q.size, np.iinfo(np.int64).max)
                np.minimum.at(last, query, score)
                floor = np.where(full, last, 1)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(score), pa.array(members, pa.list_(pa.int64()))],
                                         ["query", "score", "members"])

    return classes.select("m", "bag", "members").mapInArrow(run, "query int, score long, members array<long>")


def _search(docs: DataFrame, asked: list, k: int, doc_id: str, text: str) -> DataFrame:
    """The best documents for one block of queries (item_id, text)."""
    spark, queries = docs.sparkSession, Queries([text for _, text in asked])
    bags = stored(term_bags(docs, queries, doc_id, text), "term-bags")
    size = bags.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    queries.weigh(count_holders(bags, len(queries.number)), size.docs)
    sized = bags.where(F.length("bag") > 0).select(
        F.xxhash64("bag").alias("key"), "bag", "doc_id", F.expr(f"25 + (75 * n * {size.docs}L) div {size.terms}L").alias("m"))
    alike = ["key", "m", "bag"]
    smallest = sized.withColumn("at", F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))).where(F.col("at") <= k)
    classes = smallest.groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    found = best_classes(classes, queries, k).select("query", "score", F.explode("members").alias("doc_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's ``k`` best documents.

    Only scores above 0 count; equal scores go by ascending document id, a NULL
    id last.  A NULL text has no terms.  Repeated document rows rank one after
    the other; a repeated query row is answered once, while different texts
    under one query id are each answered under it.
    """
    asked = stored(queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).alias("text")).distinct(),
                   "search-queries")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (
        _search(docs, asked.where(block == b).orderBy("item_id", "text").collect(), k, doc_id, text) for b in range(blocks)))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that best match each benchmark item."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
