"""The stages joined up, on a few documents that the test makes."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(i, n=90):
    return " ".join(f"word{(i * 31 + k * k * 7) % 9973}" for k in range(n))


def test_stages(spark, tmp_path):
    texts = [prose(i) for i in range(60)] + [prose(3), prose(4).upper(), "spam " * 80, "short", None, ""]
    texts.append(prose(70) + " made.up@example.com")
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r.doc_id: r for r in docs.collect()})
    good = {*range(62), 66}
    assert set(seen[0]) == good and set(seen[1]) == set(seen[2]) == good - {60, 61}
    assert seen[2][66].text == prose(70) + " [EMAIL]" and seen[2][66].n_chars == len(seen[2][66].text)
    assert seen[2][5].text == prose(5) and set(seen[3]) <= set(seen[2])
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(seen[3])
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    filled = Counter()
    for r in packed:  # as stored: each sequence's pieces follow each other
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        assert np.frombuffer(r.ids, "<u4").tolist() == [*encoder.encode(seen[3][r.doc_id].text).ids, 0]
