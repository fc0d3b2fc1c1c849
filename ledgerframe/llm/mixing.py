"""Mixing document sources to target weights without sorting documents.

Every document gets a fixed 60-bit hash.  A source's budget is a hash
threshold: documents below it are taken.  To find it, words are summed by
source and hash bucket (one bucket per leading 15 bits), the running sum
names the bucket where the budget runs out, and only that bucket is summed
again by its next 15 bits, until four levels name a single hash.  Each level
shuffles at most 32,768 sums per source, and applying the result is a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import SPACES

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
LEVELS, DIGIT_BITS = 4, 15
HASH_BITS = LEVELS * DIGIT_BITS


def n_words(text):
    """Words in a text: the places where a word character follows white space."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.regexp_count(spaced, F.lit("[^ ]+")).cast("long")


def document_hash(doc_id, text):
    """A fixed hash of id and text in [0, 2^60); equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    share ``total_share`` of all words.  No target exceeds ``max_epochs``
    times its source; what is cut off goes to the others by weight, again and
    again.  That settles where every target is the smaller of its limit and
    ``level * weight``: with sources ordered by limit per weight, the running
    sums give the level.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    s = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(every) * float(total_share)
    s = s.withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    s = s.withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return s.select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, ``epochs`` every document is taken, and the hash ``threshold``
    below which it is taken once more."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        F.col("source").alias("_source"), epochs.cast("long").alias("epochs"), F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - epochs * F.col("source_size")).alias("left")).withColumn("more", F.col("left") > 0)
    for level in range(1, LEVELS + 1):
        state = stored(state, "mix-level")
        rest = HASH_BITS - DIGIT_BITS * level
        digit = F.shiftright("hash", rest)
        inside = sizes.join(state, F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftright("hash", rest + DIGIT_BITS) == F.col("prefix")))
        sums = inside.groupBy("_source", digit.alias("digit")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left"))
        running = Window.partitionBy("_source").orderBy("digit")
        sums = sums.withColumn("upto", F.sum("words").over(running))
        # the bucket in which the budget runs out, with what was left on entering it
        edge = sums.where(F.col("upto") > F.col("left")).groupBy(F.col("_source").alias("_edge")).agg(
            F.min(F.struct("digit", (F.col("left") - F.col("upto") + F.col("words")).alias("left"),
                           "words")).alias("e"))
        joined = state.join(edge, F.col("_source").eqNullSafe(F.col("_edge")), "left")
        # a budget that no bucket exceeds takes everything: the prefix after the last one
        past = F.shiftleft(F.col("prefix") + 1, DIGIT_BITS)
        state = joined.select(
            "_source", "epochs", "more", F.coalesce("e.digit", past).alias("prefix"),
            F.coalesce("e.left", F.lit(0.0)).alias("left"), F.coalesce("e.words", F.lit(0)).alias("edge_words"))
    # the last hash goes in if that brings the source nearer its target
    nearer = (2 * F.col("left") >= F.col("edge_words")) & (F.col("edge_words") > 0)
    # without a budget beyond whole epochs, documents without words are not taken once more either
    threshold = F.when(F.col("more"), F.col("prefix") + nearer.cast("long")).otherwise(0)
    return stored(state.select("_source", "epochs", threshold.alias("threshold")),
                  "mix-thresholds")


def _sizes(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    return stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              document_hash(F.col(doc_id), F.col(text)).alias("hash"),
                              n_words(F.col(text)).alias("size")), "mix-sizes")


def _times(hashed):
    return F.col("epochs") + (hashed < F.col("threshold")).cast("long")


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document row: its words, its source's words and target, and
    the words taken from it (0, once or twice its size).

    A rerun takes the same documents.  Rows equal in id and text are taken or
    left together.  A document without words counts 0 and a source without
    words has target 0.
    """
    sizes = _sizes(docs, doc_id, text, source)
    targets = stored(source_targets(sizes), "mix-targets")
    plan = _thresholds(sizes, targets).join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * _times(F.col("hash"))).alias("taken"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with their own columns; a
    document taken twice is there twice."""
    sizes = _sizes(docs, doc_id, text, source)
    plan = _thresholds(sizes, stored(source_targets(sizes), "mix-targets"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(source).alias("_of"),
                       document_hash(F.col(doc_id), F.col(text)).alias("_hash"))
    taken = rows.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).withColumn("_times", _times(F.col("_hash")))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of all words, weighing sources 3, 1, 2 in turn, takes of each document."""
    return mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
