"""Quality rules: a table of thresholds over text ratios, compiled into one Spark projection.

Everything is built-in Spark expressions. A text's measures are counts of its words, symbols,
repeated lines, repeated eight-word windows and stop words; a rule bounds the ratio of two of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import WORD, words_of

SYMBOLS = "[#*$%&|<>]"

# Frequent function words of languages written mostly in plain ASCII letters: English, German, French,
# Spanish, Italian and Portuguese, Dutch, Indonesian, Swahili.
STOP_WORDS = (
    "the of and to in a is that for it as with was on be by at this from are "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur au plus pas avec "
    "de la que el en y a los se del las un por con no una su para es al "
    "di che il per non sono si della o do da em os "
    "het een van dat niet te op "
    "yang dan untuk dengan ini itu "
    "ya na wa kwa ni za katika"
).split()

# (ratio name, smallest value, largest value, fewest words of a text that the rule judges).
RULES = (
    ("mean_word_chars", 2.0, 16.0, 20),
    ("symbols_per_word", None, 0.15, 20),
    ("duplicate_line_share", None, 0.5, 20),
    ("shouted_word_share", None, 0.5, 20),
    ("stop_words_or_accents", 0.01, None, 20),
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def repeated_window_words(words: Column, n: int = WINDOW) -> Column:
    """How many words lie in ``n``-word windows that the text holds twice or more.

    Windows are compared by a 64-bit hash. A text without a repeated window, the usual case,
    stops after one distinct count; otherwise the windows are sorted once and the words below
    the repeated ones are counted from the gaps between their starts.
    """
    hashes = F.when(
        F.size(words) >= n,
        F.transform(F.sequence(F.lit(1), F.size(words) - F.lit(n - 1)),
                    lambda i: F.xxhash64(F.slice(words, i, n))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("h"), i.alias("i"))))
        starts = _let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, j: F.coalesce(
                (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]),
                F.get(s, j - 1)["h"] == e["h"], F.get(s, j + 1)["h"] == e["h"], F.lit(False))),
            lambda e: e["i"])))
        widths = _let(starts, lambda s: F.transform(
            s, lambda v, j: F.least(F.lit(n), F.coalesce(F.get(s, j + 1) - v, F.lit(n)))))
        return F.aggregate(widths, F.lit(0), lambda total, w: total + w)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
                .otherwise(F.lit(0))).cast("long")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures(text: Column) -> Column:
    """Counts over the whole text (null: none) as one struct."""
    stop = sorted(set(STOP_WORDS))
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    return _let(F.struct(words_of(body).alias("w"), lines.alias("l")), lambda parts: F.struct(
        F.size(parts["w"]).cast("long").alias("n_words"),
        F.length(F.concat_ws("", parts["w"])).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(parts["l"]).cast("long").alias("n_lines"),
        (F.size(parts["l"]) - F.size(F.array_distinct(parts["l"]))).cast("long").alias("n_dup_lines"),
        repeated_window_words(parts["w"]).alias("n_repeat_words"),
        F.size(F.filter(parts["w"], lambda x: F.lower(x).isin(stop))).cast("long").alias("n_stop_words"),
        F.regexp_count(body, F.lit(r"[^\x00-\x7F]+")).cast("long").alias("n_accented"),
        F.regexp_count(body, F.lit("!!")).cast("long").alias("n_shouts"),
    ))


def rule_verdict(m: Column, rules=RULES) -> Column:
    """Whether the measures ``m`` meet every threshold of ``rules``, as one boolean expression."""
    some = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_chars": m["word_chars"] / some,
        "symbols_per_word": m["n_symbols"] / some,
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "shouted_word_share": m["n_shouts"] / some,
        # Where a tenth of the words hold other letters, the list may not know the language.
        "stop_words_or_accents": F.greatest(m["n_stop_words"], m["n_accented"] / 10) / some,
    }
    checks = []
    for name, low, high, least in rules:
        ok = F.lit(True)
        if low is not None:
            ok = ok & (ratios[name] >= low)
        if high is not None:
            ok = ok & (ratios[name] <= high)
        checks.append(ok | (m["n_words"] < least))
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def judge(text: Column, rules=RULES) -> Column:
    """A struct of the measures of a text and the booleans ``base_failed`` and ``kept``.

    A text fails outright with fewer than 20 words, which a null or empty text has, or when over
    30 % of its words lie in repeated windows; it is kept if it also passes every rule. Each row
    is judged alone, so repeated rows get equal verdicts. It is one expression, so a filter on it
    works everything out once per row.
    """
    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (
            100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return F.struct(m.alias("measures"), failed.alias("base_failed"),
                        (~failed & rule_verdict(m, rules)).alias("kept"))
    return _let(measures(text), verdict)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is kept."""
    return docs.where(judge(F.col("text"))["kept"])


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document the counts behind the rules and the verdict."""
    judged = docs.select("doc_id", judge(F.col("text")).alias("quality"))
    counts = [F.col(f"quality.measures.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "quality.base_failed", "quality.kept")
