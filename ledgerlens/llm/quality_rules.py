"""Drop documents that stand out from others of their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
#: Words in a row that count as a repeat when they come twice.
WINDOW = 8
#: Signals, and the least distance of a threshold from the quartile: guards groups that hardly vary.
SIGNALS = {"symbol_share": 0.1, "repeat_share": 0.25, "duplicate_line_share": 0.5, "word_length": 6.0}
#: A group's quartiles are drawn towards its language's as if that many documents more had those.
LANGUAGE_ROWS = 10
_SKETCH = 800


def document_signals(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Adds to ``doc_id``, ``lang`` and ``source``: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those that
    equal an earlier one) and ``n_repeat_words`` (words in eight-word windows that the text
    holds twice or more). A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(
        *("doc_id", "lang", "source"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        lines.alias("lines"),
        (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
    )
    count = F.size("words")
    windows = F.when(
        count >= WINDOW,
        F.transform(F.sequence(F.lit(1), count - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    found = found.select(
        *("doc_id", "lang", "source", "n_symbols"),
        count.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("placed", F.when(repeats, placed)).drop("windows")
    twice = F.filter(
        "placed",
        lambda p, k: (F.get("placed", k - 1)["h"] == p["h"]) | F.coalesce(F.get("placed", k + 1)["h"] == p["h"], F.lit(False)),
    )
    found = found.withColumn("starts", F.sort_array(F.transform(twice, lambda p: p["i"]))).drop("placed")
    steps = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW))))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def _shares() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def adaptive_thresholds(signals: DataFrame, *, spread: float = 4.0) -> DataFrame:
    """Upper thresholds of every signal for each ``lang`` and ``source``.

    Each group keeps a quantile sketch per signal; sketches of a language's
    sources merge into the language's. A group's quartiles are the mean of its own
    and the language's, where its own weigh more the more documents it has. A
    threshold lies ``spread`` quartile distances, and at least the signal's own
    distance, above the upper quartile.
    """
    shares = _shares()
    groups = signals.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c.cast("double"), _SKETCH).alias(s) for s, c in shares.items())
    )
    groups = stored(groups, "sketches")
    merged = groups.groupBy(F.col("lang").alias("of")).agg(*(F.kll_merge_agg_double(s, _SKETCH).alias(f"all_{s}") for s in shares))
    joined = groups.join(merged, groups.lang.eqNullSafe(merged.of))

    def threshold(signal: str) -> Column:
        own = F.col("n") / (F.col("n") + LANGUAGE_ROWS)

        def quantile(q: float) -> Column:
            group, language = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for s in (signal, f"all_{signal}"))
            return own * group + (1 - own) * language

        low, high = quantile(0.25), quantile(0.75)
        return F.round(high + F.greatest(spread * (high - low), F.lit(SIGNALS[signal])), 2).alias(f"most_{signal}")

    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *map(threshold, shares))


def apply_rules(docs: DataFrame, *, spread: float = 4.0) -> DataFrame:
    """Every document's signals and whether it is kept.

    A document fails the base rules (``base_failed``) with under 20 words, or
    with over 30% of them in repeated windows. Of the others those are ``kept``
    whose signals stay below the thresholds of their language and source. Null
    languages and sources are groups like others. One row per row of ``docs``
    (``doc_id``, ``text``, ``lang``, ``source``).
    """
    signals = stored(document_signals(docs), "signals")
    limits = adaptive_thresholds(signals, spread=spread)
    same = signals.lang.eqNullSafe(limits.of_lang) & signals.source.eqNullSafe(limits.of_source)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for signal, share in _shares().items():
        usual = usual & (share <= F.col(f"most_{signal}"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return signals.join(limits, same).select("doc_id", *counts, failed.alias("base_failed"), (~failed & usual).alias("kept"))
