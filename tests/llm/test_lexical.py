"""Best documents against reference SQL, and odd rows against a plain ranking."""

import math
from collections import Counter

import duckdb
import pytest

from bank_data import sf_dir
from ledgerframe.llm import lexical
from ledgerframe.llm.lexical import BEST_DOCUMENTS_SQL, benchmark_matches, best_documents, terms

DOCS, ITEMS = "doc_id long, text string, score int, rank int", "item_id long, text string, doc_id int"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    folder, con = sf_dir(scale), duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = sorted(map(tuple, benchmark_matches(spark, folder).collect()))
    assert got == sorted(con.execute(BEST_DOCUMENTS_SQL).fetchall())


def ranked(docs, text, k):
    """The best documents by scoring every row."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    docs_with, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    found = []
    for i, bag in bags:
        m = 25 + 75 * bag.total() * docs_with // max(length, 1)
        score = 0
        for t in terms(text):
            held = sum(1 for _, b in bags if b[t])
            if bag[t]:
                score += math.floor(1000 * math.log((2 * docs_with + 2) / (2 * held + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
        if score:
            found.append((-score, math.inf if i is None else i))
    return [(n, None if i == math.inf else i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1)]


def test_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 40)  # several blocks of queries
    monkeypatch.setattr(lexical, "CELLS", 6)
    docs = [(i, "Red fox, red-fox den") for i in range(30, 0, -1)] + [(40, "red"), (41, "RED"), (42, "fox Été"), (43, None),
            (44, "..."), (None, "red fox"), (40, "red"), (45, "den " * 50_000), (46, "été Été")]
    items = {1: "red fox den", 2: "fox fox", 3: "nothing shared", 4: None, 5: "Été", 6: "den"}
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], DOCS).repartition(4)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items.items()] + [(2, "fox fox", 0)], ITEMS)
    got = sorted(map(tuple, best_documents(table, asked, k=7).collect()))
    assert got == sorted((i, *row) for i, t in items.items() for row in ranked(docs, t, 7))
    empty = spark.createDataFrame([], DOCS)
    assert best_documents(empty, asked).count() == 0 and best_documents(table, spark.createDataFrame([], ITEMS)).count() == 0
