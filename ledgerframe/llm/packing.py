"""Packing tokenized documents into training sequences of fixed length.

Only the histogram of piece lengths decides the packing, so planning takes the
same few seconds for any number of documents:

1. lengths over a quarter of a sequence are sorted and cut into groups of equal
   cardinality; every length in a group counts as the group's largest;
2. with so few sizes, a linear programme over ways to fill one sequence finds
   how often to use each way (new ways are added while they would help);
3. the groups' actual pieces take all places that the plan reserves.  They are
   shorter than the plan assumed, so the last place of a sequence goes to the
   longest piece that its room really holds;
4. short and left-over pieces, from long to short, each go to the sequence with
   the least room that still holds them.

The plan names places by length and rank ("the 70th to 90th piece of 512
tokens"); ranks are counted per length in parallel buckets.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..session import stored
from .words import LAST_ID

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUPS = 128  # of long pieces
LARGE = 4  # a piece over this fraction of a sequence is long, so three fit at most
BUCKET_ROWS = 200_000
# How the vocabulary's tokenizer splits text before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def load_encoder(folder: str):
    """Text to token ids, for the byte-level vocabulary in ``folder``.

    The rank file gives the ids of byte_bpe_50k.json several times faster; a
    text that its splitter refuses (a very long run of white space) goes
    through the json file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    slow = []

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(fast.encode(text, allowed_special="all"), dtype="<u4")
        except ValueError:
            slow[:] = slow or [Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))]
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, dtype="<u4")

    return encode


def small_ids(ids: np.ndarray) -> bytes:
    """Token ids, all below 65,536, in a third of their bytes, to be stored and moved."""
    return pa.compress(ids.astype("<u2").tobytes(), codec="zstd", asbytes=True)


@F.pandas_udf(BinaryType())
def whole_ids(small: pd.Series, length: pd.Series) -> pd.Series:
    """The ``length`` ids that `small_ids` made small, as little-endian unsigned 32-bit ones."""
    return pd.Series([np.frombuffer(pa.decompress(x, 2 * n, "zstd", asbytes=True), "<u2").astype("<u4").tobytes()
                      for x, n in zip(small, length)], dtype=object)


def token_pieces(docs: DataFrame, tokenizer_folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token ids (its text's, then ``END_ID``) in pieces.

    A document of up to ``capacity`` ids is one piece; a longer one is cut so
    that all pieces but the first are full.  ``ids`` holds them small (see
    `whole_ids`), ``ids_crc32`` is the CRC-32 of the whole ones.  A NULL text is empty.
    ``tokenizer_folder`` defaults to the environment's TOKENIZER_DIR on each executor.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_folder or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            rows = []
            for doc, body in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(body), np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b]), small_ids(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(run, PIECES).withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def fill_patterns(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[float, list[int]]]:
    """How often to use which way of filling a sequence, to hold ``demand`` items
    of each size in the fewest sequences: (times, items of each size).

    ``sizes`` fall, and each is over a quarter of ``capacity``."""
    n, size = len(sizes), np.array(sizes)
    basis = np.diag(capacity // size).astype(float)
    # demands that differ by a trace leave no ties, so every exchange saves sequences and none comes back
    use = np.linalg.solve(basis, np.array(demand) + 1e-5 * np.arange(1, n + 1) / n)
    seen: set[int] = set()
    # for each first item, and for each first and second, the largest size that still fits; n: none
    second = np.searchsorted(-size, size - capacity)
    third = np.searchsorted(-size, size[:, None] + size - capacity)
    while (known := hash(basis.tobytes())) not in seen:
        seen.add(known)
        worth = np.linalg.solve(basis.T, np.ones(n))
        # the most valuable way to fill a sequence at these worths
        value = np.append(worth, 0.0)
        top = np.maximum.accumulate(value[::-1])[::-1]  # of each size and all smaller ones
        pairs = np.where(np.arange(n) >= second[:, None], worth + top[third], 0.0)
        after = pairs.argmax(axis=1)
        total = worth + pairs[np.arange(n), after]
        i = int(total.argmax())
        if total[i] <= 1 + 1e-6:
            break
        way = np.zeros(n + 1)
        way[i] = 1
        if pairs[i, after[i]] > 0:
            last = third[i, after[i]]
            way[after[i]] += 1
            way[last + value[last:].argmax()] += 1
        way = way[:n]
        change = np.linalg.solve(basis, way)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use = use - ratio[out] * change
        use[out] = ratio[out]
        basis[:, out] = way
    return [(float(use[j]), basis[:, j].round().astype(int).tolist()) for j in range(n)]


class Plan:
    """Places for pieces: runs of sequences that are filled alike."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.left, self.taken = capacity, dict(counts), defaultdict(int)
        self.lengths = sorted(counts)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, pieces, first sequence, offset
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, sequences)

    def put(self, length: int, count: int, first: int, offset: int) -> None:
        self.places.append((length, self.taken[length], count, first, offset))
        self.taken[length] += count
        self.left[length] -= count

    def offer(self, room: int, first: int, count: int) -> None:
        if room > 0 and count > 0:
            if not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append((first, count))

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def substitute(self, way: list[list[int]], times: int) -> None:
        """Fill ``times`` new sequences, one piece per place, from the lengths
        (longest first) of each place's group; the last of several places takes
        the longest long piece that fits."""
        first = self.open(times)
        runs = [(first, times, 0)]
        for place, lengths in enumerate(way, 1):
            filled = []
            for start, count, used in runs:
                while count:
                    if 1 < place == len(way):
                        lengths = self.lengths[bisect_right(self.lengths, self.capacity // LARGE):
                                               bisect_right(self.lengths, self.capacity - used)][::-1]
                    length = next((x for x in lengths if self.left[x]), None)
                    if length is None:
                        break
                    n = min(count, self.left[length])
                    self.put(length, n, start, used)
                    filled.append((start, n, used + length))
                    start, count = start + n, count - n
                if count:
                    filled.append((start, count, used))
            runs = filled
        for start, count, used in runs:
            self.offer(self.capacity - used, start, count)

    def best_fit(self, length: int) -> None:
        """Place all that is left of one length, each where the least room remains."""
        while count := self.left[length]:
            i = bisect_left(self.rooms, length)
            if i == len(self.rooms):
                fresh = -(-count // (self.capacity // length))
                self.offer(self.capacity, self.open(fresh), fresh)
                continue
            room = self.rooms[i]
            first, sequences = self.runs[room].pop()
            if not self.runs[room]:
                self.rooms.pop(i)
            n = min(count, sequences)
            self.put(length, n, first, self.capacity - room)
            self.offer(room, first + n, sequences - n)
            self.offer(room - length, first, n)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> Plan:
    """Places for ``counts[length]`` pieces of each length in few sequences."""
    counts = {k: v for k, v in counts.items() if v}
    plan = Plan(counts, capacity)
    large = sorted((x for x in counts if capacity > x > capacity // LARGE), reverse=True)
    share = -(-sum(counts[x] for x in large) // groups) if large else 0
    members, demand = [[]], [0]
    for length in large:
        if demand[-1] >= share:
            members.append([])
            demand.append(0)
        members[-1].append(length)
        demand[-1] += counts[length]
    if large:
        ways = fill_patterns([m[0] for m in members], demand, capacity)
        # those with the most room to spare choose first
        for times, way in sorted(ways, key=lambda x: sum(members[g][0] * n for g, n in enumerate(x[1]))):
            if int(times + 1e-3) > 0:
                plan.substitute([members[g] for g, n in enumerate(way) for _ in range(n)], int(times + 1e-3))
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` plus ``rank``, which counts from 0 among pieces of one length.

    Hot lengths are split: ranks are counted inside buckets, then shifted by
    the sizes of the buckets before."""
    buckets = pieces.count() // BUCKET_ROWS + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return dealt.withColumn("rank", F.row_number().over(within)).join(shifts, ["length", "bucket"]).withColumn(
        "rank", F.col("rank") - 1 + F.col("shift")).drop("bucket", "shift")


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of each of ``pieces`` (row, doc_id, piece, length, ids_crc32): its
    ``row``, ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    # at most one row per length up to the capacity
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan_sequences(counts, capacity).places), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(places)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(np.int64), batch["rank"].to_numpy(np.int64)
            at = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            yield pd.DataFrame({"row": batch["row"], "sequence_id": at[:, 3] + rank - at[:, 1], "offset": at[:, 4]})

    known = _ranked(pieces.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID))))
    return known.select("row", "length", "rank").mapInPandas(run, "row long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, together: bool = False) -> DataFrame:
    """Every piece of every document with its token ids and its place.

    ``sequence_id`` and ``offset`` say where the piece's ``ids`` go: a sequence
    is the ids of its pieces joined by offset, without gaps.  ``ids`` holds
    little-endian unsigned 32-bit ids, ``ids_crc32`` is their CRC-32.  Each
    repeated row is packed on its own.  With ``together``, the pieces of one
    sequence are next to each other by offset.
    """
    pieces = token_pieces(docs, tokenizer_folder, doc_id, text, capacity)
    known = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    packed = known.join(place_pieces(known.drop("ids"), capacity), "row")
    if together:
        packed = packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
                         whole_ids("ids", "length").alias("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all documents in sequences of 2,048 tokens, each piece's ids as their CRC-32."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")
