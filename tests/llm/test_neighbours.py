"""Neighbours against brute force: exact scores, order, ties and recall."""

import numpy as np

from ledgerframe.llm.neighbours import nearest, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, vec string, score int"


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(12_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[5000:7000] = points[0]
    rows = [(i, p.tolist(), "x", 1) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] * 64, [1.0, 2.0], [1.0, 3.0]]
    rows += [(20_000 + i, v, "x", 1) for i, v in enumerate(odd)] + [(None, rows[0][1], "x", 1), rows[3], rows[100]]
    table = usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    asked = table.where("vec_id % 100 = 0 or vec_id = 20006")
    got = {}
    for r in nearest(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got.pop(20_006) == [(1, 20_007, 1.0)]
    assert len(got) == 120
    hits, exact = 0, points.astype(float)
    for query, found in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(len(exact)), distance))[:10]
        hits += len({v for _, v, _ in found} & set(want.tolist()))
        assert [n for n, *_ in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda x: (x[2], x[1]))
        assert np.allclose([s for *_, s in found], distance[[v for _, v, _ in found]], rtol=0, atol=1e-12)
    assert [v for _, v, _ in got[5000]] == [0, *range(5001, 5010)]
    assert hits >= 0.93 * 10 * len(got)


def test_few_or_no_vectors(spark):
    empty = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest(empty, empty).count() == 0
    few = usable_vectors(spark.createDataFrame([(i, [float(i + 1)], "x", 1) for i in range(3)], SCHEMA))
    assert [(r.vec_id, r.score) for r in nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1.0), (2, 2.0)]
