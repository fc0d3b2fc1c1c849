"""Fingerprints and copy groups against all-pairs comparison."""

import random

import numpy as np
import pytest

from ledgerframe.llm import simhash as simhash_module
from ledgerframe.llm.simhash import BKTree, copy_groups, drop_near_copies, near_links, simhash

SCHEMA = "doc_id long, text string, fp string, first string"


def groups(values, radius):
    """Smallest member of each value's group, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_tree_finds_all_within(spark):
    rng = random.Random(5)
    values = list({rng.getrandbits(12) for _ in range(600)})
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.values[i] for i in tree.within(v, 2)) == sorted(x for x in values if (x ^ v).bit_count() <= 2)


@pytest.mark.parametrize("shard", [simhash_module.SHARD, 20])  # the second divides crowded shards
def test_links_join_every_near_pair(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash_module, "SHARD", shard)
    rng = random.Random(6)
    values = {0, 2**64 - 1}
    for _ in range(60):
        v = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(v)
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    values |= {rng.getrandbits(12) << 50 for _ in range(150)}  # most parts are equal here
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    links = near_links(spark.createDataFrame(signed, "fp long"), 2).collect()
    want = groups(sorted(values), 2)
    joined = {v: v for v in values}

    def find(v):
        while joined[v] != v:
            v = joined[v]
        return v

    for a, b in links:
        a, b = a & (2**64 - 1), b & (2**64 - 1)
        assert 0 < (a ^ b).bit_count() <= 2
        x, y = sorted((find(a), find(b)))
        joined[y] = x
    assert {v: find(v) for v in values} == want


def test_copy_groups(spark):
    rng = random.Random(7)
    base = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(400)) for _ in range(12)]
    texts = [None, "", "  \n", "one", "ONE", "two words", "Ä b c", "ä b c", *base]
    texts += [t.replace(t.split()[200], "changed", 1) for t in base] + [base[0]] * 20 + [base[1].upper()]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "lonely text here", "x", "y"), (None, "other text over there", "x", "y"),
                                         rows[9]], SCHEMA).repartition(4)
    got = copy_groups(docs).collect()
    assert len(got) == len(rows) + 3
    fps = {i: simhash(t) for i, t, *_ in rows}
    want = groups(sorted(set(fps.values())), 2)
    smallest = {}
    for i, fp in fps.items():
        smallest.setdefault(want[fp], i)
    for r in got:
        if r.doc_id is not None:
            assert r.fp & (2**64 - 1) == fps[r.doc_id]
            assert r.component_id == smallest[want[fps[r.doc_id]]]
        else:
            assert r.component_id is None
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(smallest.values()) and ids.count(None) == 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert copy_groups(docs).count() == 0 and drop_near_copies(docs).count() == 0
