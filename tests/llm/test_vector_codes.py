"""Codes and codebooks against Lloyd's rounds over one plain table."""

import numpy as np

from ledgerframe.llm import vector_codes
from ledgerframe.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def plain_codes(rows):
    rows = sorted(rows)
    vectors = np.floor(1024 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(np.int64)
    parts = np.split(vectors, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    nearest = lambda p, book: ((p[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(4):
        for part, book in zip(parts, books):
            entry = nearest(part, book)
            for e in np.unique(entry):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    entries = [nearest(p, b) for p, b in zip(parts, books)]
    error = sum(((p - b[e]) ** 2).sum(axis=1) for p, b, e in zip(parts, books, entries))
    return {i: ("".join(f"{e[n]:02x}" for e in entries), int(error[n])) for n, (i, _) in enumerate(rows)}, np.stack(books)


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED", 50)  # crowded entries have several owners
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 8)).astype(np.float32)
    points[300:600] = points[0]
    points[700] *= 10_000  # beyond what float products hold exactly
    rows = [(i * 3, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("-inf")] + [0.0] * 7]
    table = [(i, v, i % 5 or None, 0) for i, v in rows + [(5000 + n, v) for n, v in enumerate(odd)]]
    coded, books = compress(spark.createDataFrame(table, SCHEMA).repartition(6))
    want, want_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert (books == want_books).all()


def test_few_repeated_or_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1, 0), (1, [0.5] * 4, 1, 0), (None, [0.0] * 4, None, 0)]
    got = sorted(map(tuple, compress(spark.createDataFrame(rows, SCHEMA))[0].collect()), key=repr)
    assert got == [(1, 1, "00000000", 0), (1, 1, "00000000", 0), (None, None, "02020202", 0)]
    assert compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
