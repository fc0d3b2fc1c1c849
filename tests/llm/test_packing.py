"""Token pieces against the plain tokenizer, and packings without gaps."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerframe.llm import packing
from ledgerframe.llm.packing import load_encoder, pack_documents, plan_sequences

SCHEMA = "doc_id long, text string, length int, rank string"


def check_gapless(rows, capacity):
    """rows: (sequence, offset, length); returns the number of sequences."""
    by_sequence = defaultdict(list)
    for sequence, offset, length in rows:
        by_sequence[sequence].append((offset, length))
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def best_fit_decreasing(lengths, capacity=2048):
    rooms, used = [], 0
    for x in sorted(lengths, reverse=True):
        i = bisect_left(rooms, x)
        room = rooms.pop(i) if i < len(rooms) else capacity
        used += i == len(rooms) and room == capacity
        insort(rooms, room - x)
    return used


def test_plans_are_near_the_least_possible():
    rng = random.Random(2)
    for n, draw in ((0, None), (1, lambda: 5), (3000, lambda: rng.randint(1, 2048)), (3000, lambda: rng.randint(600, 1100)),
                    (5000, lambda: min(2048, int(rng.lognormvariate(5.5, 1)) + 1)), (1000, lambda: 700)):
        lengths = [draw() for _ in range(n)]
        plan = plan_sequences(Counter(lengths))
        rows, placed = [], Counter()
        for length, rank, count, first, offset in sorted(plan.places):
            assert rank == placed[length]
            placed[length] += count
            rows += [(first + i, offset, length) for i in range(count)]
        assert placed == Counter(lengths)
        used = check_gapless(rows, 2048)
        assert used <= min(1.005 * best_fit_decreasing(lengths), 1.5 * sum(lengths) / 2048) + 1


def test_long_pieces_fill_whole_sequences():
    # 900 + 600 + 548 and 700 + 700 + 648 tokens fill a sequence exactly
    lengths = [900, 648, 600, 548, 700, 700] * 100
    assert best_fit_decreasing(lengths) > 200
    plan = plan_sequences(Counter(lengths))
    rows = [(first + i, offset, length) for length, _, count, first, offset in plan.places for i in range(count)]
    assert Counter(length for *_, length in rows) == Counter(lengths)
    assert check_gapless(rows, 2048) == plan.sequences == 200


def test_encoder_equals_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    plain, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), load_encoder(folder)
    for text in ("", " ", "It's 3 o'clock  \n\n", "é日本語🙂\x00", "a<|endoftext|> b", " " * 30_000 + "x", "ab" * 20_000,
                 "　" * 50, "x  \t y", " \n" * 600_000, "　" * 1_200_000):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_are_packed_whole(spark):
    rng = random.Random(4)
    texts = [" ".join("word" * rng.randint(1, 3) for _ in range(rng.randint(0, 900))) for _ in range(150)]
    rows = list(enumerate([None, "", "x " * 9000, *texts])) + [(None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = pack_documents(docs).collect()
    assert check_gapless([(r.sequence_id, r.offset, r.length) for r in got], 2048) <= 1.05 * sum(
        r.length for r in got) / 2048 + 3
    encode = load_encoder(os.environ["TOKENIZER_DIR"])
    want = Counter()
    for doc, text in rows:
        ids = np.append(encode(text or ""), 0).astype("<u4")
        first = len(ids) if len(ids) <= 2048 else len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids), 2048), len(ids)]
        want.update((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in got)


def test_ids_are_stored_small_and_given_whole(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(packing, "stored", lambda df, name: kept.append(df.cache()) or kept[-1])
    docs = spark.createDataFrame([(i, f"{i} is one of many numbers " * 300, 1, "x") for i in range(20)], SCHEMA)
    got = pack_documents(docs, together=True).collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in got)
    places = [(r.sequence_id, r.offset) for r in got]
    starts = [s for i, (s, _) in enumerate(places) if not i or places[i - 1][0] != s]
    assert len(starts) == len(set(starts)) and all(a[0] != b[0] or a[1] < b[1] for a, b in zip(places, places[1:]))
    assert sum(len(r.ids) for r in kept[0].collect()) < 2 * sum(r.length for r in got)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
