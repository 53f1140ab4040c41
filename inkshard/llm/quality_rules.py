"""Quality rules for texts, as a table of thresholds that becomes one projection.

Every measure is a built-in expression of the text column, so a corpus is judged
in a single pass without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.session import read_table

WHITE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as by at are this be from or was not "
    "le la les de des et un une que qui est en du pour dans par sur au ou "
    "der die das und ist ein eine zu den von mit auf nicht im sich dem "
    "el los las y es una por con para se del al como lo su"
).split()


class Rule(NamedTuple):
    """A measure and the range in which it must lie."""

    measure: str
    least: float
    most: float


# What running prose satisfies in any of these languages; tables, symbol noise
# and repeated boilerplate do not.
RULES = (
    Rule("n_words", 50, float("inf")),
    Rule("mean_word_length", 2.0, 16.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_words_per_word", 0.02, 1.0),
    Rule("duplicate_line_share", 0.0, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, length: int = 3) -> Column:
    """How many words lie in runs of ``length`` words that the text holds twice
    or more. Sorting the runs brings equal ones together."""

    def count(runs: Column) -> Column:
        again = F.filter(runs, lambda r, i: (F.get(runs, i - 1).key == r.key) | (F.get(runs, i + 1).key == r.key))
        covered = F.flatten(F.transform(again, lambda r: F.array(*(r.at + k for k in range(length)))))
        return F.size(F.array_distinct(covered))

    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(length))).alias("key"), i.alias("at")))
    return F.when(F.size(words) >= length, let(F.sort_array(runs), count)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of everything the rules compare."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    words = F.filter(F.split(text, f"[{WHITE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.struct(let(words, of_words).alias("words"), let(lines, of_lines).alias("lines"),
                    symbols.cast("long").alias("n_symbols"))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the struct columns measured and ratios, the array failed with
    the measures outside their range, and base_failed.

    base_failed marks texts of under 50 words, or with over half of their words in
    repeated runs of three. Null texts count as empty. Ratios of an empty text are 0.
    Columns of ``docs`` with one of these names give way.
    """
    found = docs.drop("ratios", "failed", "base_failed").withColumn("measured", measures(F.coalesce("text", F.lit(""))))
    words, lines = F.col("measured.words"), F.col("measured.lines")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    ratios = {
        "n_words": words.n_words.cast("double"),
        "mean_word_length": share(words.word_chars, words.n_words),
        "symbols_per_word": share(F.col("measured.n_symbols"), words.n_words),
        "stop_words_per_word": share(words.n_stop_words, words.n_words),
        "duplicate_line_share": share(lines.n_dup_lines, lines.n_lines),
    }
    failed = [F.when(~ratios[r.measure].between(r.least, r.most), F.lit(r.measure)) for r in rules]
    return found.select(
        "*", F.struct(*(v.alias(k) for k, v in ratios.items())).alias("ratios"),
        F.array_compact(F.array(*failed)).alias("failed"),
        ((words.n_words < 50) | (100 * words.n_repeat_words > 50 * words.n_words)).alias("base_failed"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the quality rules and whether it is kept."""
    docs = apply_rules(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "measured.words.n_words", "measured.words.word_chars", "measured.n_symbols",
        "measured.lines.n_dup_lines", "measured.words.n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "ratios", "failed")
