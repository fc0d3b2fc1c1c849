"""Personal data in text: strict patterns, plus a conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that
follow the rules to the letter.  A linear-chain conditional random field over
word shapes adds what they miss, such as phone numbers without a country
code.  It learns from a small labelled table in a second or two.  Each line is a
chain of its own, and every kind of personal data holds a digit or an @, so lines
without either cannot add a find and are not tagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pii_examples import EXAMPLES
from .words import LAST_ID

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
CELLS = 1 << 16  # tokens decoded at once

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_DIGIT = re.compile(r"[^0-9]+")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit of a number is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found outward from each @."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what follows a pattern, by kind, then place."""
    if not HINT.search(text):
        return []
    spans = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0])]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def hinted_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line that holds a digit or an @."""
    end = 0
    while hint := HINT.search(text, end):
        start, end = text.rfind("\n", 0, hint.start()) + 1, text.find("\n", hint.start())
        end = len(text) if end < 0 else end
        yield start, end


def shape(word: str) -> str:
    """A word's pattern of digits, letters and signs."""
    return re.sub(r"[0-9]+", lambda m: f"d{min(len(m[0]), 9)}", re.sub(r"[^\W\d_]+", "x", word))


def word_features(words: list[str]) -> list[list[str]]:
    """What the tagger sees of each word: its shape, its number of digits,
    whether they pass the card check, and the neighbours' shapes."""
    shapes = ["<", *map(shape, words), ">"]
    found = []
    for i, word in enumerate(words, 1):
        digits = NOT_DIGIT.sub("", word)
        address = len(parts := word.strip(".,;:()!?").split(".")) == 4 and all(
            p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
        found.append([f"s {shapes[i]}", f"n {min(len(digits), 20)}", f"p {shapes[i - 1]}", f"f {shapes[i + 1]}",
                      f"ps {shapes[i - 1]} {shapes[i]}", f"sf {shapes[i]} {shapes[i + 1]}",
                      f"card {is_card(word)}", f"address {address}", f"@ {0 < word.find('@') < len(word) - 2}"])
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """A linear-chain conditional random field over word features."""

    def __init__(self, labelled: Iterable[str] = EXAMPLES, rounds: int = 200) -> None:
        self.ids: dict[str, int] = {}
        lines = [self._labelled(line) for line in labelled]
        features = [word_features(words) for words, _ in lines]
        for name in (f for line in features for word in line for f in word):
            self.ids.setdefault(name, len(self.ids))
        n_labels = len(LABELS)
        self.weights, self.moves = np.zeros((len(self.ids) + 1, n_labels)), np.zeros((n_labels, n_labels))
        x, held = self._padded(features)
        gold = np.zeros((*held.shape, n_labels))
        steps = np.zeros((n_labels, n_labels))
        for i, (_, tags) in enumerate(lines):
            gold[i, range(len(tags)), tags] = 1
            np.add.at(steps, (tags[:-1], tags[1:]), 1)
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        square = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for n in range(1, rounds + 1):
            seen, moved = self._expected(x, held)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, (seen - gold)[:, :, None, :])
            slope[-1] = 0
            for k, (value, grad) in enumerate(((self.weights, slope), (self.moves, moved - steps))):
                grad = grad + 0.02 * value
                speed[k] = 0.9 * speed[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad**2
                value -= 0.1 * speed[k] / (1 - 0.9**n) / (np.sqrt(square[k] / (1 - 0.999**n)) + 1e-8)

    @staticmethod
    def _labelled(line: str) -> tuple[list[str], list[int]]:
        """The words of a marked-up line and the index of each one's label."""
        words, tags = [], []
        for plain, kind, value in re.findall(r"([^{}]+)|\{(\w+):([^}]*)\}", line):
            for i, word in enumerate(WORD.findall(plain or value)):
                if plain and not re.search(r"\w", word):
                    continue  # a stop or comma that belongs to the word before
                words.append(word)
                tags.append(LABELS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
        return words, tags

    def _padded(self, lines: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers (line, word, feature) and which places hold a word."""
        x = np.full((len(lines), max(map(len, lines)), 9), len(self.ids))
        held = np.zeros(x.shape[:2], dtype=bool)
        for i, line in enumerate(lines):
            held[i, :len(line)] = True
            x[i, :len(line)] = [[self.ids.get(f, len(self.ids)) for f in word] for word in line]
        return x, held

    def _expected(self, x: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels of each word and expected moves between labels."""
        score = self.weights[x].sum(axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, score.shape[1]):
            step = _log_sum(ahead[:, t - 1, :, None] + self.moves, 1) + score[:, t]
            ahead[:, t] = np.where(held[:, t, None], step, ahead[:, t - 1])
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        moved = np.zeros_like(self.moves)
        for t in range(score.shape[1] - 2, -1, -1):
            after = self.moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :]
            behind[:, t] = np.where(held[:, t + 1, None], _log_sum(after, 2), 0)
            moved += (np.exp(ahead[:, t, :, None] + after - total) * held[:, t + 1, None, None]).sum(axis=0)
        return np.exp(ahead + behind - total) * held[..., None], moved

    def best_labels(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each line's words (Viterbi), lines side by side."""
        x, held = self._padded([word_features(words) for words in lines])
        score = self.weights[x].sum(axis=2)
        back = np.zeros(score.shape, dtype=np.int8)
        best = score[:, 0]
        for t in range(1, score.shape[1]):
            step = best[:, :, None] + self.moves
            back[:, t] = np.where(held[:, t, None], step.argmax(axis=1), np.arange(len(LABELS)))
            best = np.where(held[:, t, None], step.max(axis=1) + score[:, t], best)
        tags = np.zeros(held.shape, dtype=int)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(score.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(tags)), t, tags[:, t]]
        return [row[:len(words)] for row, words in zip(tags, lines)]

    def labels_of_long_line(self, text: str, places: np.ndarray) -> np.ndarray:
        """``best_labels`` of one line of any length, whose words are seen ``CELLS`` at a time."""
        best, back = np.zeros(len(LABELS)), np.zeros((len(places), len(LABELS)), dtype=np.int8)
        for start in range(0, len(places), CELLS):
            first, end = max(start - 1, 0), min(start + CELLS, len(places))
            words = [text[a:b] for a, b in places[first:end + 1]]  # with a neighbour on either side
            score = self.weights[self._padded([word_features(words)])[0][0]].sum(axis=1)[start - first:end - first]
            for t, own in enumerate(score, start):
                step = best[:, None] + (self.moves if t else 0)
                back[t], best = step.argmax(axis=0), step.max(axis=0) + own
        tags = np.zeros(len(places), dtype=int)
        tags[-1] = best.argmax()
        for t in range(len(places) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """What the tagger finds in each text, without the signs around it."""
        lines = [(i, np.fromiter((x for word in WORD.finditer(text, *line) for x in word.span()), np.int64).reshape(-1, 2))
                 for i, text in enumerate(texts) for line in hinted_lines(text)]
        lines.sort(key=lambda line: len(line[1]))
        found: list[list[Span]] = [[] for _ in texts]
        while lines:
            some = max(1, CELLS // len(lines[-1][1]))
            part, lines = lines[-some:], lines[:-some]
            if len(part[0][1]) > CELLS:
                labels = [self.labels_of_long_line(texts[part[0][0]], part[0][1])]
            else:
                labels = self.best_labels([[texts[i][a:b] for a, b in words] for i, words in part])
            for (i, words), tags in zip(part, labels):
                for at in np.flatnonzero(tags):
                    kind, joined = LABELS[tags[at]][2:], LABELS[tags[at]][0] == "I" and at and tags[at - 1]
                    start = found[i].pop()[1] if joined and found[i] else int(words[at, 0])
                    found[i].append((kind, start, int(words[at, 1])))
        return [[s for s in (self._trimmed(text, *span) for span in spans) if s] for text, spans in zip(texts, found)]

    @staticmethod
    def _trimmed(text: str, kind: str, start: int, end: int) -> Span | None:
        while end > start and text[end - 1] in ".,;:!?)\"'|>":
            end -= 1
        while start < end and text[start] in ",;:\"'|<":
            start += 1
        digits = len(NOT_DIGIT.sub("", text[start:end]))
        fits = {"email": "@" in text[start:end], "ip": 4 <= digits <= 12, "card": 16 <= digits <= 19, "phone": 7 <= digits <= 15}
        return (kind, start, end) if end > start and fits[kind] else None


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and those plus the tagger's that touch none of them."""
    pairs = []
    for text, tagged in zip(texts, tagger.spans(texts)):
        base = pattern_spans(text)
        more = [s for s in tagged if not any(s[1] < b[2] and b[1] < s[2] for b in base)]
        pairs.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), *s[1:]))))
    return pairs


def spell(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document row, ``spans`` and ``base_spans`` as kind:start:end lists
    in characters, and the number of pattern spans of each kind.

    A NULL or empty text holds none.  Texts are read whole.
    """
    tagger = Tagger()
    counts = [f"n_{kind}" for kind in KINDS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, (base, spans) in zip(batch["doc_id"], all_spans(list(batch["text"]), tagger)):
                kinds = [s[0] for s in base]
                rows.append((doc, *map(kinds.count, KINDS), spell(base), spell(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *counts, "base_spans", "spans"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_spans string, spans string"
    return rows.mapInPandas(run, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in [EMAIL]."""
    tagger = Tagger()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        done = []
        for body, (_, spans) in zip(texts, all_spans([t or "" for t in texts], tagger)):
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if end > at:
                    parts += [body[at:start], f"[{kind.upper()}]"] if start >= at else []
                    at = end
            done.append(body if body is None else "".join(parts) + body[at:])
        return pd.Series(done, dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of what the patterns find."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
