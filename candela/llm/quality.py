"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on with as was be by are from "
    "der die und den von zu das mit des im ist dem nicht ein eine "
    "de la le et les en un une du que est pour dans qui "
    "el y los se las por con una su al lo"
).split()

SYMBOLS = "#*$%&|<>"
SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """Bounds for a share: 100 * part / whole must lie in [least, most]."""

    name: str
    part: str
    whole: str
    least: float = 0
    most: float = float("inf")

    def broken(self) -> Column:
        share, whole = 100 * F.col(self.part), F.col(self.whole)
        return (whole > 0) & ((share < self.least * whole) | (share > self.most * whole))


#: Texts that break one of these are not worth reading at all.
BASE_RULES = (Rule("repeated_words", "n_repeat_words", "n_words", most=50),)
LEAST_WORDS = 50

RULES = (
    Rule("word_length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("stop_words", "n_stop_words", "n_words", least=3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=50),
)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts that the rules are about, for the whole text of each row.

    Adds n_words, word_chars (code points in words), n_symbols, n_stop_words,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one)
    and n_repeat_words (words inside a three-word window that the text holds
    twice or more, the first one included). Words are runs without ASCII white
    space. A null text has no words; columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in _MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *own,
        F.filter(F.split(body, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.char_length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    # Windows in the order of their hashes, so that equal ones are neighbours.
    windows = split.withColumn(
        "_windows",
        F.expr(
            """sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
                 (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) as h, i as i)))"""
        ),
    )
    found = windows.withColumn(
        "_at",
        F.expr(
            """sort_array(transform(filter(_windows,
                 (w, k) -> w.h <=> get(_windows, k - 1).h or w.h <=> get(_windows, k + 1).h), w -> w.i))"""
        ),
    )
    # A window adds those of its words that the one before it has not covered.
    covered = F.expr("aggregate(transform(_at, (i, k) -> least(3, i - coalesce(get(_at, k - 1), -3))), 0, (n, x) -> n + x)")
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )
    # Filters on a measure must not be pushed below this point: they would put
    # the array functions inside one another and work them out per element.
    return found.select(*own, F.inline(F.array(measures)))


_MEASURES = {"n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words"}


def judge(
    measured: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Add base_failed, broken_rules (names, in table order) and kept."""
    base = F.col("n_words") < least_words
    for rule in base_rules:
        base = base | rule.broken()
    broken = F.array_compact(F.array(*(F.when(r.broken(), F.lit(r.name)) for r in rules)))
    return (
        measured.withColumn("base_failed", base)
        .withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
