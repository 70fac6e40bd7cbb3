"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a text (length, symbols, stop words, lines).
The ratios and the verdict are built-in column expressions, so a document is
judged where it is read, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.llm.texts import let, words_of


class Rule(NamedTuple):
    """A text passes when ``low <= metric <= high``; a null bound is open."""

    metric: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("shouts_per_word", None, 0.3),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.5),
)

#: Very frequent words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "a", "in", "that", "is", "for", "with",
              "de", "la", "le", "les", "et", "des", "un", "une", "en", "est", "du", "que",
              "der", "die", "das", "und", "zu", "von", "den", "mit", "ist", "ein",
              "el", "los", "las", "y", "del", "por", "con", "una", "se", "no")

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words inside a window of ``width`` words that occurs at least twice.

    ``width`` is a power of two: keys of runs are joined pairwise until they
    span a window.  A text whose half windows all differ needs no last step.
    """
    def covered(keys: Column) -> Column:
        tagged = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        def twice(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["key"] == row["key"], F.lit(False))
            return F.filter(rows, lambda row, i: same(row, i + 1) | (i > 0) & same(row, F.greatest(i - 1, F.lit(0))))
        starts = F.sort_array(F.transform(let(tagged, twice), lambda row: row["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")),
            lambda seen, at: F.struct(at.alias("last"),
                                      (seen["total"] + F.least(F.lit(width), at - seen["last"])).alias("total")),
            lambda seen: seen["total"])
    def joined(keys: Column, apart: int) -> Column:
        """Key of each run of ``2 * apart`` words from the keys of runs of ``apart``."""
        size = F.greatest(F.size(keys) - apart, F.lit(0))
        return F.zip_with(F.slice(keys, F.lit(1), size), F.slice(keys, F.lit(apart + 1), size),
                          lambda one, other: F.xxhash64(one, other))
    def search(keys: Column, apart: int) -> Column:
        if apart == width:
            return F.when(_all_differ(keys), 0).otherwise(covered(keys))
        longer = let(joined(keys, apart), lambda k: search(k, 2 * apart))
        return F.when(_all_differ(keys), 0).otherwise(longer) if 2 * apart == width else longer
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda keys: search(keys, 1))


def _all_differ(keys: Column) -> Column:
    return F.size(F.array_distinct(keys)) == F.size(keys)


def _measures(text: Column) -> Column:
    """Counts of one text as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop = [F.lit(word) for word in STOP_WORDS]
    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda word: F.rtrim(word, F.lit(".,;:")).isin(*stop))).cast("long").alias("n_stop_words"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"))
    return F.struct(
        let(words_of(text), counts).alias("words"),
        let(lines, lambda rows: F.struct(
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"))


def compile_rules(rules: tuple[Rule, ...], metrics: dict[str, Column]) -> Column:
    """One boolean expression that holds when every rule does."""
    bounds = [metrics[rule.metric] >= rule.low for rule in rules if rule.low is not None]
    bounds += [metrics[rule.metric] <= rule.high for rule in rules if rule.high is not None]
    return reduce(lambda one, other: one & other, bounds, F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as struct column ``doc``, with the counts of its text and the verdict.

    Added beside ``doc``: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  Too few words, or too many words in
    repeated windows, fail a text before any rule is asked.  A null or empty
    text has no words and is rejected.  Columns of ``docs`` keep their names
    inside ``doc``, whatever they are.
    """
    measured = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"),
                           _measures(docs[text]).alias("m"))
    m, words, lines = F.col("m"), F.col("m.words"), F.col("m.lines")
    per = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    metrics = {
        "mean_word_chars": per(words["word_chars"], words["n_words"]),
        "symbols_per_word": per(m["n_symbols"], words["n_words"]),
        "shouts_per_word": per(m["n_shouts"], words["n_words"]),
        "stop_word_share": per(words["n_stop_words"], words["n_words"]),
        "duplicate_line_share": per(lines["n_dup_lines"], lines["n_lines"]),
    }
    failed = (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEAT_PERCENT * words["n_words"])
    return measured.select(
        "doc", words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        lines["n_dup_lines"].alias("n_dup_lines"), words["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & compile_rules(rules, metrics)).alias("kept"))
