"""Removal of runs of lines that already occurred earlier.

A run counts by its lines or by its words, so a long passage counts even on a single line. Winnowing
finds what to compare: every line that counts by itself is selected, and of the line hashes in every
window that begins with a shorter line the lowest. Two texts that share a run select the same line in
it, so lines selected only once settle that most text is unique. From each line selected twice or more, the match is extended both ways: all
windows that hold it and count are looked up, the first of equal windows stays, and the lines under
later ones form the runs that go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\r\x0b\f"

#: Rows that repeat both are one document.
_KEY = ("doc_id", "text_key")


#: Between words; in scripts written without spaces each character is a word.
_WORD_GAP = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?=\S)"


def _windows(lines: str, run: int, min_words: int) -> str:
    """All windows of ``run`` lines, and of fewer lines with ``min_words`` words or more, as SQL."""
    def of(size: int) -> str:
        enough = "" if size == run else f" AND aggregate(w.words, 0, (n, x) -> n + x) >= {min_words}"
        return f"filter(transform({lines}, (x, i) -> slice({lines}, i + 1, {size})), w -> size(w) = {size}{enough})"

    return f"concat({', '.join(of(size) for size in range(1, run + 1))})"


def _selected(docs: DataFrame, run: int, min_words: int) -> DataFrame:
    """Selected lines of each document with the lines around them: ``hash``, ``at`` and ``around``.

    ``around`` holds up to ``run`` - 1 lines with text before and after the line, each with its hash, its place
    ``at`` among the lines with text, its number ``no`` and its ``words``, counted up to ``min_words``.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("no"), F.btrim(x, F.lit(SPACES)).alias("line"))),
                     lambda x: x["line"] != "")
    lines = docs.select(*_KEY, F.transform(lines, lambda x, i: F.struct(
        F.xxhash64(x["line"]).alias("hash"), (i + 1).alias("at"), x["no"].alias("no"),
        F.when(x["line"].rlike(rf"^(?:\S++\s++){{{min_words - 1}}}\S"), min_words)
        .otherwise(F.size(F.split(x["line"], _WORD_GAP, min_words))).alias("words"))).alias("lines"))
    long = f"transform(filter(lines, x -> x.words >= {min_words}), x -> x.at)"
    short = [f"transform(filter(lines, x -> x.words < {min_words}), x -> array_min(slice(lines, x.at, {size})).at)"
             for size in range(2, run + 1)]
    places = f"array_distinct(concat({', '.join([long, *short])}))"
    first = f"greatest(at - {run - 1}, 1)"
    # Each selected line takes its surroundings along before the rows part, so none carries the whole text.
    cut = f"struct(at, lines[at - 1].hash AS hash, slice(lines, {first}, at - {first} + {run}) AS around)"
    return lines.select(*_KEY, F.inline_outer(F.expr(f"transform({places}, at -> {cut})"))).where("at IS NOT NULL")


def repeated_runs(docs: DataFrame, run: int, min_words: int) -> DataFrame:
    """Maximal runs to delete: ``doc_id``, ``text_key`` and numbers ``first`` and ``last`` of their lines."""
    selected = _selected(docs, run, min_words)
    several = selected.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    windows = (
        selected.join(several, "hash", "left_semi")
        .select(*_KEY, F.explode(F.expr(
            f"filter({_windows('around', run, min_words)}, w -> exists(w, x -> x.at = at))")).alias("w"))
        .select(*_KEY, F.xxhash64(F.col("w.hash")).alias("window"), F.col("w")[0]["no"].alias("first"),
                F.element_at("w", -1)["no"].alias("last"))
        .distinct()
    )
    place = F.struct("doc_id", "text_key", "first")
    earliest = windows.groupBy("window").agg(F.min(place).alias("stays"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(earliest.select("window", "stays"), "window").where(place > F.col("stays"))
    inside = Window.partitionBy(*_KEY).orderBy("first")
    begins = F.col("first") > F.coalesce(F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        later.select(*_KEY, "first", "last").withColumn("begins", begins.cast("int"))
        .withColumn("part", F.sum("begins").over(inside))
        .groupBy(*_KEY, "part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("part")
    )


def remove_repeated_lines(docs: DataFrame, run: int = 3, min_words: int = 8) -> DataFrame:
    """Delete every run of lines that occurred earlier, in this or another document.

    A run has ``run`` or more lines, or ``min_words`` or more words on fewer lines.

    Returns one row per input row with its columns, ``text`` without the deleted lines, and ``n_lines`` and
    ``n_deleted``, which replace columns of these names. Earlier means a smaller document id, then a smaller
    hash of the text, then an earlier line; a null id comes first. Runs are judged on the input. Lines are
    compared without white space at their ends; blank lines do not count, and go with the run around them.
    Rows that repeat both id and text are one document and get equal results. Texts with fewer
    lines and words, null and empty texts stay as they are.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.col("text"))
    runs = (
        repeated_runs(rows, run, min_words)
        .groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"))
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )
    begin, end = "coalesce(get(runs, i - 1).last + 1, 0)", "coalesce(get(runs, i).first, size(lines))"
    between = F.expr(f"transform(sequence(0, size(runs)), i -> slice(lines, {begin} + 1, {end} - {begin}))")
    text = F.col("row.text")
    new = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(F.flatten(between), "\n"))
    return (
        rows.select("row", F.col("doc_id").alias("key_id"), F.col("text_key").alias("key_text"))
        .join(runs, F.col("key_id").eqNullSafe(F.col("run_id")) & (F.col("key_text") == F.col("run_key")), "left")
        .select("row", "runs", F.split(text, "\n").alias("lines"))
        .select(*(new.alias(c) if c == "text" else F.col("row")[c].alias(c)
                  for c in docs.columns if c not in ("n_lines", "n_deleted")),
                F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0))
                .cast("long").alias("n_deleted"))
    )
