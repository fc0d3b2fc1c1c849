"""Compressing vectors to four bytes with codebooks fitted by Lloyd's rounds.

A vector is cut into four parts; each part is replaced by the number of the
nearest of its codebook's 256 entries.  All arithmetic is on integers, so every
run gives the same codebooks and codes.

Parts live with their entry: an owner task holds the parts of one (position,
entry, salt), where salts split entries with very many members.  In a round

1. every owner adds up its resident members, so updating the codebooks sends one
   row of sums per owner;
2. every owner compares its members with the new entries.  Members whose entry
   stays are read from where they are; only the others move to their new owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import LAST_ID

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 24  # scaled components are held to this, so that distances fit 64 bits
OWNED = 1 << 16  # members of one owner


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each part, ties to the first, and its squared distance."""
    top = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    found = np.empty(len(parts), dtype=np.int64)
    exact = np.float64 if 4 * parts.shape[1] * float(top) ** 2 < 2**53 else np.int64  # float products are faster
    table = entries.astype(exact)
    squares = (table**2).sum(axis=1)
    for start in range(0, len(parts), 4096):
        found[start:start + 4096] = (squares - 2 * parts[start:start + 4096].astype(exact) @ table.T).argmin(axis=1)
    return found, ((parts - entries[found]) ** 2).sum(axis=1)


def vector_parts(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """Sound vectors in parts of scaled integers: ``row``, ``vec_id``, ``label``, ``position``, ``part``."""
    x = F.col(embedding).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.where(sound & (F.size(embedding) > 0)).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(vec_id).cast("long"), F.lit(LAST_ID)).alias("vec_id"),
        F.col(label).alias("label"), scaled.alias("vec"))
    cuts = F.array(*[F.expr(f"slice(vec, {p} * size(vec) div {PARTS} + 1, {p + 1} * size(vec) div {PARTS} - {p} * size(vec) div {PARTS})")
                     for p in range(PARTS)])
    return rows.select("row", "vec_id", "label", F.size("vec").alias("width"), F.posexplode(cuts).alias("position", "part"))


def first_codebooks(parts: DataFrame) -> np.ndarray:
    """The parts of the smallest ids: an array of (position, entry, component)."""
    first = [r.row for r in parts.where("position = 0").orderBy("vec_id", "part", "row").limit(ENTRIES).collect()]
    if not first:
        return np.zeros((PARTS, 0, 0), dtype=np.int64)
    part = {(r.position, r.row): r.part for r in parts.where(F.col("row").isin(first)).collect()}
    if parts.agg(F.min("width") != F.max("width")).first()[0] or len(part[0, first[0]]) != len(part[PARTS - 1, first[0]]):
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    return np.array([[part[p, row] for row in first] for p in range(PARTS)], dtype=np.int64)


def assign(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``members`` with their nearest ``entry``, its ``distance``, and whether they ``moved`` to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = (batch.column(c).to_numpy() for c in ("position", "entry"))
            flat = batch.column("part").flatten().to_numpy().astype(np.int64)
            parts = flat.reshape(batch.num_rows, codebooks.shape[2])
            entry, distance = np.zeros((2, batch.num_rows), dtype=np.int64)
            for p in range(PARTS):
                here = position == p
                entry[here], distance[here] = nearest_entries(parts[here], codebooks[p])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(entry.astype(np.int32)), pa.array(distance),
                 pa.array(entry != before)], [*kept, "entry", "distance", "moved"])

    kept = ["row", "vec_id", "label", "position", "part"]
    kinds = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in kept)
    return members.select(*kept, "entry").mapInArrow(run, f"{kinds}, entry int, distance long, moved boolean")


def with_owners(assigned: DataFrame) -> DataFrame:
    """``assigned`` members at their entries' owners: only those that moved are shuffled."""
    # at most one row per codebook entry
    sizes = assigned.groupBy("position", "entry").agg((F.count("*") / OWNED).cast("int").alias("more")).where("more > 0").collect()
    salts = F.lit(1)
    for r in sizes:
        salts = F.when((F.col("position") == r.position) & (F.col("entry") == r.entry), r.more + 1).otherwise(salts)
    moved = assigned.where("moved").withColumn("salt", F.pmod(F.xxhash64("row"), salts))
    return assigned.where("not moved").unionByName(moved.repartition("position", "entry", "salt").drop("salt"))


def update(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of its members; one without members stays."""
    shape = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((shape[0] * shape[1], shape[2]), dtype=np.int64), np.zeros(shape[0] * shape[1], dtype=np.int64)
        for batch in batches:
            owner = batch.column(0).to_numpy().astype(np.int64) * shape[1] + batch.column(1).to_numpy()
            parts = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(-1, shape[2])
            np.add.at(sums, owner, parts)
            counts += np.bincount(owner, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))],
                                         ["owner", "n", "sums"])

    sent = members.select("position", "entry", "part").mapInArrow(run, "owner long, n long, sums array<long>")
    total = sent.select("owner", "n", F.posexplode("sums").alias("i", "x")).groupBy("owner", "i").agg(
        F.sum("x").alias("x"), F.sum("n").alias("n")).toPandas().astype(np.int64)
    after = codebooks.reshape(shape[0] * shape[1], shape[2]).copy()
    after[total["owner"], total["i"]] = total["x"] // total["n"]
    return after.reshape(shape)


def compress(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
             label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every sound vector, and the codebooks.

    ``code`` holds the entry numbers as two hex digits each, ``error`` the
    squared distance from the entries.  Vectors that are NULL, empty or hold
    NULL or non-finite components are left out; all others must have one
    length, a multiple of four.  Components are scaled by 1,024 and floored;
    beyond 16,384 they count as that.  Repeated rows are coded each; a NULL id
    counts as larger than all others.
    """
    parts = stored(vector_parts(vectors, vec_id, embedding, label), "vector-parts")
    codebooks = first_codebooks(parts)
    members = parts.withColumn("entry", F.lit(-1))
    for _ in range(ROUNDS):
        members = with_owners(stored(assign(members, codebooks), "vector-members"))
        codebooks = update(members, codebooks)
    coded = assign(members, codebooks).groupBy("row").agg(
        F.first("vec_id").alias("vec_id"), F.first("label").alias("label"),
        F.sum(F.expr(f"shiftleft(bigint(entry), 8 * ({PARTS - 1} - position))")).alias("code"),
        F.sum("distance").alias("error"))
    return coded.select(F.nullif("vec_id", F.lit(LAST_ID)).alias("vec_id"), "label",
                        F.lower(F.lpad(F.hex("code"), 2 * PARTS, "0")).alias("code"), "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, its label's total error, and a digest of the codebooks."""
    coded, codebooks = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
