"""Scoring documents with an interpolated trigram model of the corpus.

A word's probability after the two words before it mixes four estimates: the
maximum-likelihood ones of the word trigram, the bigram and the word alone, and
a uniform one.  How much each counts depends on how often the two words before
were seen: contexts fall into buckets by frequency, and each bucket's weights
come from expectation-maximisation on a part of the training documents that was
left out of the counts.

Texts are kept as blocks of word numbers, which stay where they are.  Each different
n-gram of a block travels once to the task that counts it, in sorted order.  Only
its counts come back, in the same order: of the word, the bigram and the trigram
that end there.  The block finds that order again from its words.  The counts of a
word's context are those of the word before it.

No n-gram gathers in one task because it is frequent.  Rare words are dealt by
word.  Frequent words (at most `1 / FREQUENT` can exist) have known counts and
are dealt by bigram.  Bigrams of the `TOP` most frequent words are counted
beforehand, and dealt by trigram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, stored_in_buckets
from .words import LAST_ID

END = b"\n"  # closes each text; no word can equal it
END_HASH = int(np.uint64(xxhash.xxh64_intdigest(END)).astype(np.int64))
TOP = 512
FREQUENT = 2**-20
FOLDS, HELD_OUT, DELETED = 7, 2, 3
BLOCK_CHARS = 1 << 22
PART_TOKENS = 1 << 21  # words whose n-grams are counted in one task
BUCKETS = 24
MOST_BUCKETS = 1 << 14  # of stored texts
LEVELS = 64  # of an estimate, two per halving, where weights are learned
TRAIN, WEIGH, SCORE = range(3)  # what a block's texts are for: counts, counts and weights, neither
BLOCKS = "block long, use int, docs binary, lengths binary, codes binary, rare binary"


def fold(doc_id: Column) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo `FOLDS`."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS


def text_blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Texts as words (A-Z as a-z, each text closed by END), a few at a time:
    index of the first text, words, their hashes, and words per text."""
    first, words, lengths, chars = 0, [], [], 0
    for i, text in enumerate(texts, 1):
        found = (text or "").encode().lower().split()
        words += [*found, END]
        lengths.append(len(found) + 1)
        chars += len(text or "")
        if chars >= BLOCK_CHARS or i == len(texts):
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
            yield first, words, hashes, np.array(lengths)
            first, words, lengths, chars = i, [], [], 0


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and its counts over all ``docs`` (text, fold): ``n``, and ``kept`` without fold `DELETED`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column(1).to_numpy(zero_copy_only=False) != DELETED
            for first, _, hashes, lengths in text_blocks(batch.column(0).to_pylist()):
                word, back, n = np.unique(hashes, return_inverse=True, return_counts=True)
                inside = np.bincount(back, np.repeat(kept[first:first + len(lengths)], lengths), len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(inside)], ["word", "n", "kept"])

    found = docs.select("text", "fold").mapInArrow(run, "word long, n long, kept long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, which depends on their order."""
    x = a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def _before(values: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The value before each one in its text; ``start`` before the first."""
    before = np.append(start, values[:-1]).astype(np.int64)
    before[np.cumsum(lengths)[:-1]] = start
    return before


class Frequent:
    """Counts known before n-grams are dealt: row 0 of all training documents, row 1 without fold `DELETED`."""

    def __init__(self, words: np.ndarray, total: np.ndarray, distinct: np.ndarray) -> None:
        """``words``: (word, n, kept) of frequent words and of END.  A word's number is its rank by frequency."""
        words = words[np.lexsort((words[:, 0], -words[:, 1]))]
        self.words, self.counts = words[:, 0], words[:, 1:].T
        self.by_hash = np.argsort(self.words)
        self.total, self.distinct = total, distinct
        self.texts = self.counts[:, self.words == END_HASH].sum(axis=1)
        self.pairs = np.zeros((2, TOP * TOP), dtype=np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; -1 for those that are not frequent."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        place = self.by_hash[np.minimum(np.searchsorted(self.words, hashes, sorter=self.by_hash), len(self.words) - 1)]
        return np.where(self.words[place] == hashes, place, -1)

    def top_pairs(self, found: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The cell in ``pairs`` of the bigram that ends at each word; -1 for bigrams with other words."""
        before = _before(found, lengths, int(self.find(np.array([END_HASH]))[0]))
        top = (np.minimum(found, before) >= 0) & (np.maximum(found, before) < TOP)
        return np.where(top, before * TOP + found, -1)


def _small(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; bytes of the same weight stand together."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _numbers(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").reshape(n)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def encode_texts(rows: DataFrame, known: Frequent) -> DataFrame:
    """``rows`` (doc_id, fold, text) as `BLOCKS`: the number of each word, and the hashes of ``rare`` ones."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, folds = (batch.column(c).to_numpy(zero_copy_only=False).astype("<i8") for c in ("doc_id", "fold"))
            texts, uses = batch.column("text").to_pylist(), np.select([folds == HELD_OUT, folds == DELETED], [SCORE, WEIGH], TRAIN)
            for use in (TRAIN, WEIGH, SCORE):
                chosen = np.flatnonzero(uses == use)
                for first, _, hashes, lengths in text_blocks([texts[i] for i in chosen]):
                    codes = shared.value.find(hashes)
                    row = (block, use, _small(ids[chosen[first:first + len(lengths)]]), _small(lengths),
                           _small(codes + 1), hashes[codes < 0].tobytes())
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (
                        pa.int64(), pa.int32(), *[pa.binary()] * 4))], [c.split()[0] for c in BLOCKS.split(", ")])
                    block += 1

    return rows.mapInArrow(run, BLOCKS)


class Block:
    """The words of some texts, and their different n-grams in the order in which they are dealt."""

    def __init__(self, row: dict, known: Frequent) -> None:
        self.use, self.known = row["use"], known
        self.docs, self.lengths, self.found = _numbers(row["docs"]), _numbers(row["lengths"]), _numbers(row["codes"]) - 1
        self.cell = known.top_pairs(self.found, self.lengths)
        self.rare = self.found < 0
        self.hashes = known.words[self.found] if len(known.words) else np.zeros(len(self.found), np.int64)
        self.hashes[self.rare] = np.frombuffer(row["rare"], "<i8")

    def deal(self) -> None:
        """Each different n-gram has a ``part``, the hash of its last ``word`` if that is rare (else 0), and ``gram``:
        40 bits for the bigram and 24 for the word before it, or 64 for a trigram whose bigram has a known count.
        ``back`` leads from each word of the texts to its n-gram; ``times`` counts them."""
        before = _before(self.hashes, self.lengths, END_HASH)
        pair, earlier = _mixed(before, self.hashes), _before(before, self.lengths, END_HASH)
        trigram, top = _mixed(earlier, pair), self.cell >= 0
        gram = np.where(top, trigram, pair & ~0xFFFFFF | earlier & 0xFFFFFF)
        word = np.where(self.rare, self.hashes, 0)
        key = np.where(top, trigram, np.where(self.rare, word, pair)).view(np.uint64)
        part = (key % np.uint64(int(self.known.total[0]) // PART_TOKENS + 1)).astype(np.int64)
        kind = np.where(top, 2, np.where(self.rare, 0, 1))
        columns = np.stack([part, kind, word, gram])
        order = np.lexsort((gram, word, part * 3 + kind))
        columns = columns[:, order]
        new = np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))
        self.back = np.empty(len(order), np.int64)
        self.back[order] = np.cumsum(new) - 1
        self.part, self.kind, self.word, self.gram = columns[:, new]
        self.times = np.diff(np.append(np.flatnonzero(new), len(order)))

    def count(self, counted: list[dict], side: int) -> None:
        """Take the counts of the n-grams; ``side`` 1 are those without fold `DELETED`."""
        self.deal()
        known, rows = self.known, sorted(counted, key=lambda r: r["part"])
        counts = [_numbers(r["counts"]).reshape(2 if self.use == WEIGH else 1, 3, -1)[side] for r in rows]
        one, two, three = np.concatenate(counts, axis=1)[:, self.back]
        if len(known.words):
            one = np.where(self.rare, one, known.counts[side][self.found])
        two = np.where(self.cell >= 0, known.pairs[side][self.cell], two)
        self.one, texts = one, int(known.texts[side])
        before = _before(two, self.lengths, texts)
        self.bucket = buckets(before)
        self.parts = estimates(one, two, three, _before(one, self.lengths, texts), before,
                               int(known.total[side]), int(known.distinct[side]))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(len(self.lengths)), self.lengths), values, len(self.lengths))


def count_top_pairs(blocks: DataFrame, known: Frequent) -> np.ndarray:
    """The counts of all bigrams of the `TOP` most frequent words in training texts."""
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, TOP * TOP), dtype=np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            cell = Block(row, shared.value).cell
            found = np.bincount(cell[cell >= 0], minlength=TOP * TOP)
            counts += [found, found * (row["use"] == TRAIN)]
        cells = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, counts[:, cells])], ["cell", "n", "kept"])

    found = blocks.where(F.col("use") != SCORE).mapInArrow(run, "cell long, n long, kept long").groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("kept").alias("kept")).toPandas()
    counts = np.zeros((2, TOP * TOP), dtype=np.int64)
    counts[:, found["cell"].to_numpy(np.int64)] = found[["n", "kept"]].to_numpy(np.int64).T
    return counts


def deal_ngrams(blocks: DataFrame, known: Frequent) -> DataFrame:
    """The different n-grams of each block, one row for each ``part`` that counts some of them."""
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, shared.value)
            block.deal()
            cuts = np.flatnonzero(np.diff(block.part, prepend=-1))
            out = []
            for start, end in zip(cuts, np.append(cuts[1:], len(block.part))):
                at = slice(start, end)
                steps = np.diff(block.gram[at], prepend=0)  # small, as n-grams of a kind are sorted
                out.append((row["block"], row["use"], block.part[start], _small(block.kind[at]), _small(block.times[at]),
                            _small(block.word[at][block.kind[at] == 0]), _small(steps)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4))], ["block", "use", "part", "kind", "times", "word", "gram"])

    return blocks.mapInArrow(run, "block long, use int, part int, kind binary, times binary, word binary, gram binary")


def count_ngrams(dealt: DataFrame) -> DataFrame:
    """``counts`` of the n-grams of each row of ``dealt``: of the last word, the bigram and the trigram, as far as they
    were not known; for texts that weights are learned from, the same without fold `DELETED` after them."""
    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        kind, times, word, steps = ([_numbers(r[c]) for r in rows] for c in ("kind", "times", "word", "gram"))
        sizes = [len(k) for k in kind]
        gram, kind, times = _joined([np.cumsum(s) for s in steps]), _joined(kind), _joined(times)
        use = np.repeat([r["use"] for r in rows], sizes)
        counts = np.zeros((2, 3, len(gram)), np.int64)
        for i, (of, keys) in enumerate(((kind == 0, _joined(word)), (kind < 2, gram[kind < 2] >> 24), (kind < 3, gram))):
            _, back = np.unique(keys, return_inverse=True)
            for side, trained in enumerate((use != SCORE, use == TRAIN)):
                counts[side, i, of] = np.bincount(back, (times * trained)[of])[back] if len(back) else 0
        ends = np.cumsum(sizes)
        found = [_small(counts[:2 if r["use"] == WEIGH else 1, :, end - n:end].ravel()) for r, n, end in zip(rows, sizes, ends)]
        return table.select(["block", "use", "part"]).append_column("counts", pa.array(found, pa.binary()))

    return dealt.groupBy("part").applyInArrow(count, "block long, use int, part int, counts binary")


def buckets(context: np.ndarray) -> np.ndarray:
    """The bucket of each two-word context: the logarithm of its frequency."""
    return np.minimum(np.log2(context + 1.0).astype(int), BUCKETS - 1)


def estimates(one: np.ndarray, two: np.ndarray, three: np.ndarray, word_before: np.ndarray, context: np.ndarray,
              total: int, distinct: int) -> np.ndarray:
    """Estimates of each word: uniform (one share is for all unseen words), alone, after one
    word and after two.  An unseen context counts as a shorter one."""
    parts = [np.full(len(one), 1 / (distinct + 1))]
    for n, seen in ((one, np.full(len(one), total)), (two, word_before), (three, context)):
        parts.append(np.where(seen > 0, n / np.maximum(seen, 1), parts[-1]))
    return np.stack(parts)


def learn_weights(cells: np.ndarray, n: np.ndarray, distinct: int, rounds: int = 30) -> np.ndarray:
    """Each bucket's weights of the four estimates, from how often (``n``) each cell of `weight_cells` occurs."""
    levels = np.stack([cells // LEVELS**i % LEVELS for i in range(3)])
    parts = np.vstack([np.full(len(cells), 1 / (distinct + 1)), np.where(levels == LEVELS - 1, 0, 2.0 ** (-levels / 2))])
    bucket, weights = cells // LEVELS**3, np.full((BUCKETS, 4), 0.25)
    for _ in range(rounds):
        mixed = weights[bucket].T * parts
        mixed *= n / mixed.sum(axis=0)
        sums = np.stack([np.bincount(bucket, part, BUCKETS) for part in mixed], axis=1)
        weights = (sums + 0.25) / (sums + 0.25).sum(axis=1, keepdims=True)
    return weights


def weight_cells(bucket: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A word's bucket and three counted estimates as one number, each estimate rounded to one of `LEVELS`."""
    level = np.where(parts[1:] > 0, np.clip(np.round(-2 * np.log2(np.maximum(parts[1:], 1e-300))), 0, LEVELS - 2), LEVELS - 1)
    return bucket * LEVELS**3 + (level.astype(np.int64) * LEVELS ** np.arange(3)[:, None]).sum(axis=0)


def know_frequent(docs: DataFrame) -> Frequent:
    """What is known of the words of ``docs`` (text, fold) before n-grams are dealt."""
    counts = stored(count_words(docs), "word-counts")
    sums = counts.agg(*(F.coalesce(x, F.lit(0)) for x in (
        F.sum("n"), F.sum("kept"), F.count("*"), F.count_if(F.col("kept") > 0)))).first()
    frequent = counts.where((F.col("n") >= max(2, sums[0] * FREQUENT)) | (F.col("word") == END_HASH)).toPandas()
    return Frequent(frequent[["word", "n", "kept"]].to_numpy(np.int64).reshape(-1, 3), np.array(sums[:2]), np.array(sums[2:]))


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document row's log10 probability under the model and under add-one word counts.

    The model learns from documents outside fold `HELD_OUT`.  n_tokens counts
    words and the end; n_known those seen in training.  A NULL text is empty
    and a NULL id falls into the fold of the empty text.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       fold(F.col(doc_id)).alias("fold"), F.col(text).alias("text"))
    known = know_frequent(rows.where(F.col("fold") != HELD_OUT))
    # in buckets, so that only counts move to the blocks
    blocks = stored_in_buckets(encode_texts(rows, known), "text-blocks", "block",
                               min(int(known.total[0]) // PART_TOKENS + 1, MOST_BUCKETS))
    known.pairs = count_top_pairs(blocks, known)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    counted = stored(count_ngrams(deal_ngrams(blocks, known)), "ngram-counts")

    def cells(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts.to_pylist()[0], shared.value)
        block.count(counts.to_pylist(), 1)
        cell, n = np.unique(weight_cells(block.bucket, block.parts), return_counts=True)
        return pa.table({"cell": cell, "n": n})

    weigh = (df.where(F.col("use") == WEIGH).groupBy("block") for df in (blocks, counted))
    found = next(weigh).cogroup(next(weigh)).applyInArrow(cells, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas().to_numpy(np.int64).reshape(-1, 2)
    weights = learn_weights(found[:, 0], found[:, 1], int(known.distinct[1]))
    unit = float(np.log10(known.total[0] + known.distinct[0] + 1))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts.to_pylist()[0], shared.value)
        block.count(counts.to_pylist(), 0)
        mixed = (weights[block.bucket].T * block.parts).sum(axis=0)
        return pa.table({
            "doc_id": block.docs, "held_out": np.full(len(block.docs), block.use == SCORE), "n_tokens": block.lengths,
            "n_known": block.per_text(block.one > 0).astype(np.int64),
            "base_score": block.per_text(np.log10(block.one + 1.0)) - block.lengths * unit,
            "score": block.per_text(np.log10(mixed))})

    scored = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known",
                         F.lit(int(known.total[0])).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
