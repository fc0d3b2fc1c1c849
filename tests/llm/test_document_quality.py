"""Quality counts against a plain Python version, and the learned cutoffs."""

import re
from collections import Counter

from ledgerframe.llm.quality import judge_documents, keep_good_documents, learn_cutoffs, with_measures

SCHEMA = "doc_id long, text string, lang string, source string, kept string, _m int"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def plain(i, n=80):
    return " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(n))


def test_counts_and_verdicts(spark):
    odd = [None, "", " \n\t ", "a", "a b c a b c a b c", "x y z\nx y z\n\n  \nq", "é # é <b> | é", "a a a a a a",
           "spam spam spam " * 40, plain(1, 30000)]
    symbols = " ".join(f"w{k}***" for k in range(90))
    texts = odd + [plain(i) for i in range(120)] + [symbols]
    rows = [(i if i != 3 else None, t, None if i == 5 else "en", None if i % 9 == 0 else "web", "x", 1)
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[1]], SCHEMA)
    got = judge_documents(docs).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows:
        r = by_id[i]
        want = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert all(by_id[i].kept for i in range(len(odd), len(texts) - 1))
    assert not by_id[len(texts) - 1].kept and not by_id[8].kept
    good = keep_good_documents(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {r.doc_id for r in got if r.kept}


def test_boilerplate_between_lines_fails(spark):
    # made-up pages of unique words; some clean ones repeat a line, the others have a link after each line
    def page(i, n):
        return [" ".join(f"w{i}x{j}x{k}" for k in range(9)) for j in range(n)]

    clean = [page(i, 6 + i % 15) for i in range(150)]
    clean = [lines + lines[:1] if i % 10 == 0 else lines for i, lines in enumerate(clean)]
    linked = [[x for line in page(i, n) for x in (line, "Read more")] for i, n in ((200, 10), (201, 25), (202, 60))]
    rows = [(i, "\n".join(lines), "en", "web", "x", 1) for i, lines in enumerate(clean + linked)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i, r in sorted(got.items()) if not r.kept] == [150, 151, 152]


def test_cutoffs_change_smoothly_with_group_size(spark):
    # made-up symbol shares: a group of its own kind among many plain documents
    def cutoff(n):
        rows = [(i, " ".join(f"w{i}x{k}#" for k in range(60 + i % 7)), "en", "odd", "x", 1) for i in range(n)]
        rows += [(1000 + i, plain(i, 60 + i % 9), "en", "web", "x", 1) for i in range(400)]
        found = learn_cutoffs(with_measures(spark.createDataFrame(rows, SCHEMA).drop("_m"))).where("source = 'odd'")
        return found.first().symbol_share_high

    small, just_under, just_over, large = map(cutoff, (10, 99, 101, 400))
    assert small < just_under < just_over < large and just_over - just_under < 0.05 * large


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert judge_documents(docs).count() == 0
    assert keep_good_documents(docs).count() == 0
