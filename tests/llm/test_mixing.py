"""Targets against repeated resharing, and the words taken against the targets."""

import random
from collections import Counter

import pytest

from ledgerframe.llm.mixing import mix_documents, mix_plan

SCHEMA = "doc_id long, text string, source string, size int, epochs int"


def reshared(sizes):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        share = {s: left * weight[s] / total for s in open_sources}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_sources.discard(s)
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = ["b", "a", None, "Z", "é", "", "big", "big", "big"]
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))), rng.choice(sources), 0, 0)
            for i in range(1500)]
    rows += [(9001, None, "a", 0, 0), (9002, "", "empty", 0, 0), (None, "one two", "b", 0, 0), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want, taken = reshared(sizes), Counter()
    for r in plan:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 60
    again = {(r.doc_id, r.size): r.taken for r in mix_plan(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.size): r.taken for r in plan}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    assert words == +taken


def test_no_document_is_taken_three_times(spark):
    # source "a" is small, so it reaches its limit of two copies; every other document has no words
    rows = [(i, "w x" if i % 2 else " ", "a", 0, 0) for i in range(300)] + [(1000 + i, "w " * 50, "b", 0, 0) for i in range(100)]
    copies = Counter(r.doc_id for r in mix_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.source == "a")
    assert set(copies.values()) == {2} and len(copies) == 300


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_plan(docs).count() == 0 and mix_documents(docs).count() == 0
