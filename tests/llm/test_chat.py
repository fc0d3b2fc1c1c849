"""Formatted conversations split back into their turns."""

import hashlib

from ledgerframe.llm.chat import format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, pieces string, turns int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    # made-up turns, some of them holding the template's control strings
    tricky = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "[", "<", "", "a<s>b", "[/INST]", "é\n</s>", "$1 \\ end\\", "<<s>>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricky)]
    rows += [(2, i, ("user", "user", "assistant", "assistant", "a</s>b", None)[i % 6], t) for i, t in enumerate(tricky)]
    rows += [(3, 0, "assistant", None), (3, 0, "assistant", None), (3, None, "system", "first"), (None, 1, "user", "x")]
    rows += [(4, i, "assistant" if i % 3 else "user", f"turn {i}") for i in range(50_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in read_back(format_conversations(docs)).collect()}
    assert len(got) == 5
    for conv in got:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_no_turns(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
