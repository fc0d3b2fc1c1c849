"""Quality rules for documents, with cutoffs learned per language and source.

Fixed cutoffs suit one kind of text: a share of repeated phrases that marks
spam in news is normal in recipes.  Here every (language, source) group sets
its own.  Quantile sketches of each measure are built map-side and merged, so
a group of any size costs a few kilobytes, and a group with few documents
borrows the merged sketch of its language, or of everything.

Most documents have no repeated line at all, so the plain shares of a group
often do not vary.  What one more occurrence would make of each share does: it
is large in short documents and small in long ones.  Cutoffs are learned from
these high estimates and judge low ones, so a single repeat in a short text
is no evidence against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import SPACES, words

SYMBOLS = "#*$%&|<>"
# measure -> (fence below, fence above, reach): a document fails when the
# measure lies further outside the group's middle half than ``reach`` times its width.
MEASURES = {
    "word_length": (True, True, 8.0),
    "symbol_share": (False, True, 1.5),
    "dup_line_share": (False, True, 1.5),
    "repeat_share": (False, True, 1.5),
}
SKETCH_K = 2000
PRIOR = 100  # documents that the cutoffs of the wider group count as


def _repeated_words(w: Column, windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more, each once.

    The windows come sorted by (hash, position); equal neighbours are repeats.
    Every repeat then covers the words that the one before it did not."""
    repeats = F.filter(windows, lambda x, i: (x.h == F.get(windows, i - 1).h).eqNullSafe(True)
                       | (x.h == F.get(windows, i + 1).h).eqNullSafe(True))
    at = F.sort_array(F.transform(repeats, lambda x: x.p))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        at, start,
        lambda acc, p: F.struct(p.alias("last"), (acc.n + F.least(F.lit(3), p - acc.last)).alias("n")),
        lambda acc: acc.n,
    )


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus one struct column ``_m`` of counts taken over the whole text.

    n_words, word_chars (characters in words), n_symbols, n_lines and
    n_dup_lines (lines with a word; those equal to an earlier one) and
    n_repeat_words.  A NULL or empty text counts zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    step = docs.withColumn("_w", words(F.col(text))).withColumn("_l", lines)
    w = F.col("_w")
    triples = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p")),
    )
    step = step.withColumn("_t", F.sort_array(triples))
    measures = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        _repeated_words(w, F.col("_t")).alias("n_repeat_words"),
    )
    # A generated column: filters on it then run after the counting, instead of
    # being pushed below it, where they would count once more for every condition.
    return step.withColumn("_m", F.explode(F.array(measures))).drop("_w", "_l", "_t")


def base_failed(m: Column) -> Column:
    """Under 50 words, or over half of them in repeated phrases."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def _estimates(m: Column) -> dict[str, tuple[Column, Column]]:
    """A low and a high estimate of each measure.

    Shares are taken as if the text went on for one more occurrence and as
    much without one; the high estimate counts that occurrence.  A sentence of
    ten words that comes twice covers twenty."""
    def share(part: Column, whole: Column, once: int) -> tuple[Column, Column]:
        return part / (whole + 2 * once), (part + once) / (whole + 2 * once)

    length = m.word_chars / m.n_words
    return {
        "word_length": (length, length),
        "symbol_share": share(m.n_symbols, m.word_chars, 1),
        "dup_line_share": share(m.n_dup_lines, m.n_lines, 1),
        "repeat_share": share(m.n_repeat_words, m.n_words, 20),
    }


def learn_cutoffs(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source`` and a low and high cutoff for each measure.

    Learned from the documents that pass the base rules.  A group's cutoffs are
    averaged with its language's, which count as ``PRIOR`` documents, and those
    with the cutoffs of all; so small groups lean on wider ones, and cutoffs change
    smoothly with size.  A NULL language or source is a group of its own.
    """
    m = F.col("_m")
    high = {k: estimates[1] for k, estimates in _estimates(m).items()}
    usable = measured.where(~base_failed(m)).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
    groups = stored(usable.agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(high[k], SKETCH_K).alias(k) for k in MEASURES]), "quality-sketches")
    merged = [F.kll_merge_agg_double(k, SKETCH_K).alias(f"{k}_up") for k in MEASURES]
    langs = groups.groupBy(F.col("lang").alias("lang_up")).agg(F.sum("n").alias("n_up"), *merged)
    every = groups.agg(*[F.kll_merge_agg_double(k, SKETCH_K).alias(k) for k in MEASURES]).first()  # one small row
    near = groups.join(langs, F.col("lang").eqNullSafe(F.col("lang_up")))
    cuts = []
    for k, (below, above, reach) in MEASURES.items():
        def fences(sketch: Column) -> tuple[Column, Column]:
            q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)

        # an empty sketch has no quantiles: it is only looked at for a group that exists
        of_all = F.when(F.col("n") > 0, F.lit(every[k]).cast("binary"))
        levels = [fences(s) for s in (of_all, F.col(f"{k}_up"), F.col(k))]
        for name, used, (cut, in_lang, own) in zip(("low", "high"), (below, above), zip(*levels)):
            for n, level in ((F.col("n_up"), in_lang), (F.col("n"), own)):
                cut = (n * level + PRIOR * cut) / (n + PRIOR)
            cuts.append((cut if used else F.lit(None).cast("double")).alias(f"{k}_{name}"))
    return near.select("lang", "source", *cuts)


def with_verdict(measured: DataFrame, cutoffs: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` plus ``_kept``: passes the base rules and lies inside its group's cutoffs."""
    m = F.col("_m")
    cuts = cutoffs.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                          F.struct(*[c for c in cutoffs.columns if c not in ("lang", "source")]).alias("_cuts"))
    joined = measured.join(
        cuts, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    inside = ~base_failed(m)
    for k, (share, _) in _estimates(m).items():
        # a document that fails the base rules may have no words to divide by
        value = F.when(~base_failed(m), share)
        low, high = F.col("_cuts")[f"{k}_low"], F.col("_cuts")[f"{k}_high"]
        inside &= ~F.coalesce((value < low) | (value > high), value < low, value > high, F.lit(False))
    return joined.withColumn("_kept", inside).drop("_lang", "_source", "_cuts")


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """One row per document row: its id, counts, base verdict and final verdict.

    Repeated rows are judged each for itself; other columns of ``docs`` are
    not read.  The text is read once: the counts are stored without it.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                       F.col(text).alias("text"))
    measured = stored(with_measures(rows).drop("text"), "quality-measures")
    m = F.col("_m")
    judged = with_verdict(measured, stored(learn_cutoffs(measured), "quality-cutoffs"))
    return judged.select("doc_id", m.n_words.alias("n_words"), m.word_chars.alias("word_chars"),
                         m.n_symbols.alias("n_symbols"), m.n_dup_lines.alias("n_dup_lines"),
                         m.n_repeat_words.alias("n_repeat_words"),
                         base_failed(m).alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    The counts are taken twice, once to learn the cutoffs and once to apply
    them, which costs less than moving every text through a join.
    """
    inner = docs.select(F.struct("*").alias("_row"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                        F.col(source).alias("source"))
    measured = with_measures(inner)
    cutoffs = stored(learn_cutoffs(measured), "quality-cutoffs")
    return with_verdict(measured, cutoffs).where("_kept").select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
