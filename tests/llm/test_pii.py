"""Patterns against plain regular expressions, and the tagger on unseen text.

All personal data in this file is made up for the tests.
"""

import random
import re

import numpy as np

from ledgerframe.llm import pii
from ledgerframe.llm.pii import Tagger, find_personal_data, luhn, pattern_spans, redact, spell
from ledgerframe.llm.pii_examples import EXAMPLES

SCHEMA = "doc_id long, text string, spans string, n_email int"


def plain_spans(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(digits(m)) <= 15]


def test_patterns_equal_plain_expressions():
    rng = random.Random(8)
    for _ in range(6000):
        text = "".join(rng.choice("a@.-+ 0123456789é@..") for _ in range(rng.randint(0, 60)))
        assert pattern_spans(text) == plain_spans(text), text
    card = "4111 1111-1111 1111"
    assert pattern_spans(f"x{card} y") == [("card", 1, 20)]
    for long in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" + " " * 300_000, "a@" * 100_000):
        pattern_spans(long)


def test_tagger_learns_from_part_of_the_table():
    held_out = EXAMPLES[::5]
    tagger = Tagger([line for line in EXAMPLES if line not in held_out])
    right = total = 0
    for words, tags in map(tagger._labelled, held_out):
        right += sum(tagger.best_labels([words])[0] == tags)
        total += len(words)
    assert right >= 0.9 * total


def test_long_lines_are_tagged_in_parts(monkeypatch):
    tagger = Tagger()
    words = (" ".join(re.sub(r"\{\w+:([^}]*)\}", r"\1", line) for line in EXAMPLES) + " end").split()
    text, places = " ".join(words), []
    for word in words:
        start = places[-1][1] + 1 if places else 0
        places.append((start, start + len(word)))
    want, whole = tagger.best_labels([words])[0], tagger.spans([text])
    assert want.any()
    for cells in (1, 7, len(words) - 1):
        monkeypatch.setattr(pii, "CELLS", cells)
        assert (tagger.labels_of_long_line(text, np.array(places)) == want).all()
        assert tagger.spans([text]) == whole


def test_spans_in_documents(spark):
    texts = [None, "", "clean words only\n" * 50, "call (609) 555-0132 or mail x.y@example.com.", "no 12 of 30",
             "é 4111111111111111 4012888888881881 é", "\n\n192.0.2.1", "word " * 50_000 + "192.0.2.1"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "192.0.2.1", "x", 1)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    found = find_personal_data(docs).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: r for r in found}
    for i, text in enumerate(texts):
        assert spans[i].base_spans == spell(plain_spans(text or ""))
        assert set(filter(None, spans[i].base_spans.split(","))) <= set(spans[i].spans.split(","))
    assert spans[3].spans == "email:28:43,phone:5:19" and spans[3].n_phone == 0
    assert spans[5].spans == "card:2:18,card:19:35" and spans[2].spans == spans[4].spans == ""
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[3] == "call [PHONE] or mail [EMAIL]." and clean[0] is None and clean[2] == texts[2]
    assert redact(docs).columns == docs.columns
    assert find_personal_data(docs.limit(0)).count() == 0
