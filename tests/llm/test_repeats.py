"""Repeated passages against comparing every window of every document."""

import random

from ledgerframe.llm.repeats import WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, kept string, first int"


def expected(rows):
    first = {}
    for doc, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i:i + WINDOW])
            first[key] = min(first.get(key, doc), doc)
    for doc, text, *_ in rows:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - WINDOW + 1) if first[tuple(words[i:i + WINDOW])] < doc
                for k in range(WINDOW)}
        yield doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_every_repeated_window_goes(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 60, 90, 200, 400)] + [["same"] * 120, ["a", "b"] * 70]
    texts = [None, "", " ".join(fresh(30)), "word " * 30_000]
    for _ in range(160):
        words = fresh(rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            part = list(rng.choice(passages))
            cut = rng.randint(0, 15)
            part = part[cut:len(part) - rng.randint(0, 15)]
            if part and rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edited"
            words += part + fresh(rng.randint(0, 20))
        texts.append((" " if rng.random() < 0.7 else " \n").join(words))
    texts += [texts[10], texts[11], texts[11] + " more"]
    order = rng.sample(range(1000), len(texts))
    rows = [(i, t, "x", 1) for i, t in zip(order, texts)]
    rows += [rows[20], (2**63 - 1, texts[12], "x", 1)]
    docs = spark.createDataFrame([(None if i == 2**63 - 1 else i, *r) for i, *r in rows], SCHEMA).repartition(5)
    got = sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept)
                 for r in remove_repeats(docs).collect())
    assert got == sorted(expected(rows))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
