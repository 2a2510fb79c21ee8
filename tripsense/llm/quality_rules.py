"""Rule-based text quality: measures of every document and a cascade that stops at the first rejection.

All rules give the same verdict in any order, so their order is free to save work: each is timed and
counted on a sample, and those that reject most for their cost come first. A rule's cost is the time that
judging the sample many times over takes beyond reading it as often, so the fixed time of a Spark job does
not count.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that the cost and selectivity of each rule are estimated on, about.
SAMPLE_ROWS = 1000

SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = "[\\x20\\x09-\\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document, as an SQL condition on its text and measures."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.5 * size(split(text, '\\n'))"),
    Rule("word length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("exclamations", "regexp_count(text, '!') > 0.2 * n_words"),
    Rule("capitals", "regexp_count(text, '[A-Z]') > 0.4 * word_chars"),
    Rule("words without letters", "regexp_count(text, '(?<![^\\\\s])[^\\\\p{L}\\\\s]+(?![^\\\\s])') > 0.2 * n_words"),
)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the measures of each text; null counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in windows of three words that occur twice or more in
    the text). Each window's hash is sorted together with its place, which brings equal windows together.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.split(F.btrim("text", F.lit(SPACES)), _SPACE_RUN).alias("words"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"))
    rows = rows.select(
        "doc_id", "text", "words", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    rows = rows.withColumn("windows", F.sort_array(F.expr(
        "transform(slice(words, 1, greatest(n_words - 2, 0)), (w, i) -> "
        "struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS hash, i AS at))")))
    rows = rows.withColumn("again", F.expr(
        "transform(filter(windows, (x, i) -> x.hash = get(windows, i + 1).hash "
        "OR x.hash = get(windows, i - 1).hash), x -> x.at)"))
    covered = F.concat("again", F.expr("transform(again, x -> x + 1)"), F.expr("transform(again, x -> x + 2)"))
    return rows.select(
        "doc_id", "text", F.col("n_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))


def cascade_order(rows: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS, turns: int = 20) -> list[Rule]:
    """Rules by rejections per second on a sample that each judges ``turns`` times, most first."""
    total = rows.count()
    if not total or len(rules) < 2:
        return list(rules)
    sample = measured(rows.sample(min(1.0, sample_rows / total), seed=7)).persist()
    several = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(turns))))

    def judged(rejects: str) -> tuple[int, float]:
        """Rejected rows and seconds, the shorter of two runs: the first also compiles the condition."""
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            # The turn takes part in the condition, so that each one judges anew.
            n = several.agg(F.count_if(F.expr(f"turn > 0 AND ({rejects})"))).first()[0]
            runs.append(time.perf_counter() - began)
        return n // turns, min(runs)

    sample.count()
    _, reading = judged("length(text) < 0")
    worth = []
    for rule in rules:
        rejected, seconds = judged(rule.rejects)
        worth.append(rejected / max(seconds - reading, 0.001))
    sample.unpersist()
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50,
                max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict of every document: one row per input row of ``doc_id`` and ``text``.

    ``base_failed`` holds for fewer than ``min_words`` words and for more than ``max_repeat_percent`` per cent
    of words in repeated windows; ``kept`` when neither the base nor any rule rejects. Null and empty texts
    have no words and fail the base. Other columns are ignored. A rule whose condition is null does not reject.
    """
    verdict = F.when(F.col("base_failed"), False)
    for rule in cascade_order(docs.select("doc_id", "text"), rules):
        verdict = verdict.when(F.expr(rule.rejects), False)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        verdict.otherwise(True).alias("kept"))
