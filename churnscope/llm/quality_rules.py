"""Quality rules whose thresholds follow the documents of each language and source.

Every document is measured once.  Quantile sketches of the measures are merged for each
language and source, each language, and all documents.  A document fails where a measure lies
far outside the bulk of its own group.  The fewer documents a group has, the more its thresholds
are those of its language, and those of a rare language are mixed with all documents' likewise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.storing import join_narrow, stored

#: Characters that hardly occur in prose.
SYMBOLS = "#*$%&|<>"
#: Measures with a threshold, the least distance above the median at which one fails, and its expression.
MEASURES = {
    "symbols_a_word": (0.25, "try_divide(n_symbols, n_words)"),
    "characters_a_word": (6.0, "try_divide(word_chars, n_words)"),
    "repeated_lines": (0.50, "try_divide(n_dup_lines, n_lines)"),
    "repeated_words": (0.40, "try_divide(n_repeat_words, n_words)"),
    "capitals": (0.30, "try_divide(n_capitals, word_chars)"),
}
#: A measure fails above median + SPREADS * (median - lower quartile), if that is farther than its least distance.
#: Bad text lies above the median, so it does not widen the spread below it until it is half of a group.
SPREADS = 6.0
#: Documents a group needs for thresholds wholly of its own.
LEAST_DOCUMENTS = 200
#: Rank error of the sketches: one in this many.
SKETCH_ACCURACY = 10_000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_BLANKS, _CAPITALS = str.maketrans("", "", " \t\n\r\x0b\x0c"), bytes(range(65, 91))


def measure(text: str) -> tuple[int, ...]:
    """Counts of one text in the order of ``_COUNTS``; words are set apart by ASCII white space."""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(once := set(windows)) < len(windows):
        seen, again = set(), set()
        for window in windows:
            (again if window in seen else seen).add(window)
        end = 0  # words before this one are counted
        for i, window in enumerate(windows):
            if window in again:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(_BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), len(data) - len(data.translate(None, _CAPITALS)))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts as long columns; a null text counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in _COUNTS) + ">")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [measure(value.as_py() or "") for value in batch]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(_COUNTS))], _COUNTS)

    # Filters on the counts must not move below and count everything twice.
    counted = run.asNondeterministic()
    return docs.withColumn("_m", counted(F.col(text))).withColumns({c: F.col(f"_m.{c}") for c in _COUNTS}).drop("_m")


def thresholds(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Upper limits of every measure: one row per language and source (``_lang``, ``_source``)."""
    keys = measured.where("n_words > 0").select(
        F.struct(F.col(language).alias("v")).alias("_lang"), F.struct(F.col(source).alias("v")).alias("_source"),
        *[F.expr(e).alias(m) for m, (_, e) in MEASURES.items()])
    sketches = [F.percentile_approx(m, [0.25, 0.5], SKETCH_ACCURACY).alias(m) for m in MEASURES]
    levels = stored(keys.rollup("_lang", "_source").agg(F.count("*").alias("n"), *sketches))
    limits = levels.select("_lang", "_source", "n", F.struct(*[
        (F.col(m)[1] + F.greatest(F.lit(least), SPREADS * (F.col(m)[1] - F.col(m)[0]))).alias(m)
        for m, (least, _) in MEASURES.items()]).alias("limits"))
    own = limits.where("_source is not null")
    wider = limits.where("_source is null and _lang is not null").select("_lang", F.col("n").alias("n_lang"), F.col("limits").alias("of_lang"))
    widest = limits.where("_lang is null").first()  # one row of a few numbers
    of_all = F.struct(*[F.lit(widest["limits"][m] if widest else None).cast("double").alias(m) for m in MEASURES])

    def mixed(n: str, limits: str, wider: Column) -> Column:
        share = F.least(F.col(n) / LEAST_DOCUMENTS, F.lit(1.0))
        return F.struct(*[(share * F.col(f"{limits}.{m}") + (1 - share) * wider[m]).alias(m) for m in MEASURES])

    return own.join(wider, "_lang").select(
        "_lang", "_source", mixed("n", "limits", mixed("n_lang", "of_lang", of_all)).alias("_limits"))


def judge(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents with measures.

    Texts under 50 words, and those with more than half their words in repeated runs of
    three, fail whatever their group; that includes null and empty texts.  Null languages and
    sources are groups like any other.  Columns already named like the results are replaced.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for name, (_, expression) in MEASURES.items():
        within &= F.coalesce(F.expr(expression) <= F.col(f"_limits.{name}"), F.lit(True))
    keyed = measured.withColumns({"_lang": F.struct(F.col(language).alias("v")), "_source": F.struct(F.col(source).alias("v"))})
    return (join_narrow(keyed, thresholds(measured, language, source), ["_lang", "_source"])
            .withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & within)
            .drop("_lang", "_source", "_limits"))
