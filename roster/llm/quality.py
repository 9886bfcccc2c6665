"""Rule-based quality filter: one Spark projection compiled from a table of thresholds.

All measures come from Spark's own functions over the whole text; no Python runs
on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~„“”‚‘’«»‹›…–—¿¡"

#: Languages whose function words are listed; texts of fewer words may lack them by chance.
LANGUAGES = ["de", "en", "es", "fr"]
LEAST_WORDS = 25

#: Scripts written without spaces between words; a word has about two of their letters.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]++"
LETTERS_A_WORD = 2

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = [
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
    "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "avec", "ce", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "al", "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
]


class Rule(NamedTuple):
    """A document passes if low <= numerator / denominator <= high; a zero denominator passes.

    A rule that does not reject ``alone`` does so only for documents that also show one of the ``SIGNS``.
    """

    name: str
    numerator: str
    denominator: str | None
    low: float
    high: float
    alone: bool = True


RULES = [
    Rule("words", "n_units", None, 10, float("inf")),
    Rule("word_length", "word_chars", "n_spaced_words", 2, 14),
    Rule("symbols", "n_symbols", "n_units", 0, 0.1),
    Rule("stop_words", "n_stop_words", "n_judged_words", 0.06, 1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.3, alone=False),
    Rule("repeated_words", "n_repeat_words", "n_words", 0, 0.2),
]

#: Closer limits; a document beyond one of them is suspect, which by itself rejects nothing.
SIGNS = [
    Rule("symbols", "n_symbols", "n_units", 0, 0.05),
    Rule("stop_words", "n_stop_words", "n_judged_words", 0.1, 1),
    Rule("word_length", "word_chars", "n_spaced_words", 3, 10),
]


def _repeat_words(words: Column, window: int) -> Column:
    """Words covered by the windows of ``window`` words that occur at least twice.

    One-element arrays bind a value once for all its uses.
    """
    zero = F.lit(0).cast("long")
    n = F.size(words) - window + 1
    hashes = F.transform(
        F.arrays_zip(*(F.slice(words, k + 1, F.greatest(n, F.lit(0))) for k in range(window))), lambda w: F.xxhash64(w)
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.lit(window), F.coalesce(x - F.get(starts, k - 1), F.lit(window))))
        return F.aggregate(steps, zero, lambda total, x: total + x)

    def repeated(hashes: Column) -> Column:
        """The upper bits of a hash and its position share one long; sorted, equal windows are neighbours."""
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(hashes) + 1)).cast("int")) - 1

        def starts(mask: Column) -> Column:
            keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
            return F.get(F.transform(F.array(F.sort_array(keys)), lambda keys: neighbours(keys, mask)), F.lit(0))

        return F.get(F.transform(F.transform(F.array(mask), starts), covered), F.lit(0))

    def neighbours(keys: Column, mask: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(keys, k).bitwiseXOR(x) <= mask, F.lit(False)) & (F.get(keys, k).bitwiseXOR(x) >= 0)

        found = F.filter(keys, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask)))

    once = F.transform(
        F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(zero)
    )
    return F.get(once, F.lit(0))


def _listed(docs: DataFrame, text: Column) -> Column:
    """Whether a text's ``lang`` is one of ``LANGUAGES`` and its letters are mostly Latin, which take one byte each."""
    if "lang" not in docs.columns:
        return F.lit(False)
    language = F.lower(F.substring_index(F.translate(F.col("lang"), "_", "-"), "-", 1))
    return F.coalesce(language.isin(LANGUAGES), F.lit(False)) & (F.octet_length(text) < 1.5 * F.length(text))


def _unspaced(text: Column) -> Column:
    """Letters of scripts without spaces, if they are most of the text; such letters take three bytes each."""
    letters = F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))
    most = F.transform(F.array(letters), lambda n: F.when(2 * n > F.length(text), n).otherwise(0))
    return F.when(F.octet_length(text) > 1.5 * F.length(text), F.get(most, F.lit(0))).otherwise(0)


def quality_measures(docs: DataFrame, text_col: str = "text", window: int = 5, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document ``row``, a struct of all its columns, and ``measures``, one of counts over the whole text.

    n_words, word_chars, n_symbols, n_stop_words, n_lines (with a word),
    n_dup_lines, n_repeat_words, n_judged_words, n_units, n_spaced_words.  A null or
    empty text has zero of everything.  Stop words count in any case and with
    punctuation around them; n_judged_words is n_words where their share tells
    something, in texts of ``least_words`` whose ``lang`` is listed, and otherwise zero.
    In texts written without spaces n_units estimates the words from the letters and
    n_spaced_words is zero; in others both are n_words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # explode over one-element arrays keeps each step from being computed again for every use
    split = docs.select(
        F.struct(docs["*"]).alias("row"),
        F.explode(
            F.array(
                F.struct(
                    F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("words"),
                    F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "").alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    _listed(docs, text).alias("listed"),
                    _unspaced(text).alias("unspaced"),
                )
            )
        ).alias("parts"),
    )
    words, lines = F.col("parts.words"), F.col("parts.lines")
    long = lambda c: c.cast("long")
    measures = F.struct(
        long(F.size(words)).alias("n_words"),
        long(F.length(F.array_join(words, ""))).alias("word_chars"),
        F.col("parts.n_symbols").alias("n_symbols"),
        long(F.size(F.filter(words, lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION))).isin(STOP_WORDS)))).alias("n_stop_words"),
        long(F.size(lines)).alias("n_lines"),
        long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        _repeat_words(words, window).alias("n_repeat_words"),
        long(F.when(F.col("parts.listed") & (F.size(words) >= least_words), F.size(words)).otherwise(0)).alias("n_judged_words"),
        long(F.size(words) + F.floor(F.col("parts.unspaced") / LETTERS_A_WORD)).alias("n_units"),
        long(F.when(F.col("parts.unspaced") > 0, 0).otherwise(F.size(words))).alias("n_spaced_words"),
    )
    return split.select("row", F.explode(F.array(measures)).alias("measures"))


def verdict(measures: Column, rules: Sequence[Rule] = tuple(RULES), signs: Sequence[Rule] = tuple(SIGNS)) -> Column:
    """The table of rules as one Boolean expression over a ``measures`` struct."""

    def passes(rule: Rule) -> Column:
        value = measures[rule.numerator].cast("double")
        if rule.denominator:
            value = F.try_divide(value, measures[rule.denominator].cast("double"))
        return F.coalesce(value.between(rule.low, rule.high), F.lit(True))

    passed, sound = F.lit(True), F.lit(True)
    for sign in signs:
        sound &= passes(sign)
    for rule in rules:
        passed &= passes(rule) if rule.alone else passes(rule) | sound
    return passed


def keep_good(docs: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """The documents that pass every rule, with their own columns; equal rows stay or go together."""
    return quality_measures(docs).where(verdict(F.col("measures"), rules)).select("row.*")
