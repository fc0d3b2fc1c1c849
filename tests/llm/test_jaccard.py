"""Overlap groups against all-pairs comparison of shingle sets."""

import random

from pyspark.sql import functions as F

from ledgerframe.llm import jaccard
from ledgerframe.llm.jaccard import overlap_groups

SCHEMA = "doc_id long, text string, n int, key string"


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def groups(rows):
    """Smallest id that each id reaches, by comparing all pairs."""
    sets, root = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def made_up_texts(seed):
    """Invented texts: copies with a few changed words, common passages, and odd ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 900)}"
    notice = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Ä b c d e", "ä b c d e", "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))] + notice * rng.randint(0, 1)
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [(100 + i, t) for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    for seed, block in ((1, 1 << 22), (2, 500)):  # the second splits families into blocks
        monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], SCHEMA).repartition(5)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs).collect()}
        assert got == groups(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    rows = [(5, text, 1, ""), (5, text, 1, ""), (None, text, 1, ""), (None, "", 1, ""), (7, None, 1, ""), (7, None, 1, "")]
    got = sorted(map(tuple, overlap_groups(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == sorted([(5, 3, 5), (5, 3, 5), (None, 3, 5), (None, 0, None), (7, 0, 7), (7, 0, 7)], key=repr)
    assert overlap_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_partners_do_not_move(spark):
    docs = spark.createDataFrame([(i, f"a b c d e {i}", 1, "") for i in range(2000)], SCHEMA)
    rows = jaccard._rows(docs, "doc_id", "text")
    classes = rows.where("doc_id < 20").select(
        F.col("doc_id").alias("key"), F.lit(2).cast("long").alias("n"), F.struct("doc_id", "text_hash").alias("first"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many classes to broadcast
    try:
        whole = jaccard._full_sets(docs, classes, "doc_id", "text")
        assert "BroadcastHashJoin" in whole._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.key for r in whole.collect()) == list(range(20))
        wanted = classes.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_text"))
        assert 20 <= jaccard._marked(rows, wanted).count() < 25
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
