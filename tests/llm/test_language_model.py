"""Baseline scores against plain Python, and the model on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import language_model
from ledgerframe.llm.language_model import BUCKETS, buckets, estimates, score_documents

SCHEMA = "doc_id long, text string, word string, n int"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_scores(spark):
    rng = random.Random(9)
    noun, verb = [f"noun{i}us" for i in range(300)], [f"verb{i}ing" for i in range(300)]
    texts = [" ".join(rng.choice(kind) for _ in range(rng.randint(1, 30)) for kind in (["The", "THE", "the"], noun, verb))
             for _ in range(400)]
    rows = [(i, t, "x", 1) for i, t in enumerate([None, "", " \n", "Ä unseen Ä", "z " * 50_000, *texts])]
    rows += [(None, "no id", "x", 1), *[(8, rows[8][1], "x", 1)] * 3]
    got = score_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    counts = Counter(t for i, text, *_ in rows if not held(i) for t in tokens(text))
    total = sum(counts.values())
    want = {}
    for i, text, *_ in rows:
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text))
        want[i] = (held(i), len(tokens(text)), sum(t in counts for t in tokens(text)), total, pytest.approx(base))
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) == want[r.doc_id]
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 12, 400).tolist()
    one, two, three = Counter(text), Counter(zip(text, text[1:])), Counter(zip(text, text[1:], text[2:]))
    weights = rng.dirichlet(np.ones(4), BUCKETS)
    words = [*one, "unseen"]
    for u, v in [*two, ("unseen", 3), ("unseen", "unseen")]:
        follow = [[n[k] for k in keys] for n, keys in (
            (one, words), (two, [(v, w) for w in words]), (three, [(u, v, w) for w in words]))]
        before = [np.full(len(words), sum(x)) for x in follow[1:]]
        parts = estimates(*map(np.array, follow), *before, len(text), len(one))
        assert (weights[buckets(before[1])].T * parts).sum() == pytest.approx(1)


def test_words_keep_their_own_context(spark):
    # made up: "york" follows "new" and "fork" follows "old"; all four are rare beside the other words
    rng = random.Random(3)
    filler = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))
    texts = [f"{filler(40)} {pair} {filler(40)}" for pair in ("new york", "old fork") * 200]
    ids = [i for i in range(5000) if zlib.crc32(str(i).encode()) % 7 != 2][:len(texts)]
    asked = [i for i in range(5000, 6000) if zlib.crc32(str(i).encode()) % 7 == 2][:4]
    rows = [*zip(ids, texts), *zip(asked, ("new york", "new fork", "old fork", "old york"))]
    got = {r.doc_id: r.score - r.base_score for r in score_documents(
        spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()}
    right, wrong, right_too, wrong_too = (got[i] for i in asked)
    assert min(right, right_too) > max(wrong, wrong_too) + 1


def test_little_is_stored_and_moved(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 30_000}" for _ in range(500)) for _ in range(400)]
    sizes = {}

    def size(step):
        def measured(*args):
            found = step(*args)
            binary = [F.octet_length(c) for c, kind in found.dtypes if kind == "binary"]
            sizes[step.__name__] = sum(map(sum, found.select(*binary).collect()))
            return found
        return measured

    for name in ("encode_texts", "deal_ngrams", "count_ngrams"):
        monkeypatch.setattr(language_model, name, size(getattr(language_model, name)))
    scored = score_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).coalesce(1))
    assert sum(sizes.values()) < 12 * 501 * len(texts)  # bytes for each word
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, "only counts move to the texts"


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
