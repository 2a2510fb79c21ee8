"""Deleted runs of lines against a direct search."""

from __future__ import annotations

import itertools
import random

from tripsense.llm.line_dedup import remove_repeated_lines


def direct_search(rows, run, order):
    seen, gone = set(), []
    for i in order:
        lines = [(k, x.strip(" \t\r\x0b\f")) for k, x in enumerate((rows[i][1] or "").split("\n"))]
        lines = [(k, x) for k, x in lines if x]
        for a, size in itertools.product(range(len(lines)), range(1, run + 1)):
            window = tuple(x for _, x in lines[a : a + size])
            if len(window) < size or size < run and len(" ".join(window).split()) < 8:
                continue
            if window in seen:
                gone.append((i, lines[a][0], lines[a + size - 1][0]))
            seen.add(window)
    out = []
    for i, (doc_id, text) in enumerate(rows):
        drop = {k for j, a, b in gone if j == i for k in range(a, b + 1)}
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in drop)
        out.append((doc_id, kept, len(drop)))
    return out


def test_matches_direct_search(spark):
    rng = random.Random(6)  # made-up lines
    rows = [(i, "\n".join(rng.choices([f"line {k}" for k in range(rng.choice([3, 6, 40]))] + [" "], k=rng.randint(0, 25))))
            for i in range(70)]
    rows += [(80, "a\nb\nc\nd"), (81, "x\n a\n\nb \nc\ny"), (82, "b\nc"), (83, "a\r\nb\r\nc"), (84, None), (85, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hash int")
    for run in (2, 3):
        got = remove_repeated_lines(docs, run).collect()
        assert sorted((r["doc_id"], r["text"], r["n_deleted"]) for r in got if r["doc_id"] != 84) == sorted(
            x for x in direct_search(rows, run, range(len(rows))) if x[0] != 84)


def test_few_lines_with_many_words_match_direct_search(spark):
    rng = random.Random(9)  # made-up lines of 1 to 12 words
    pool = [" ".join(f"w{k}" for _ in range(k)) for k in range(1, 13)] + [" "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 4)))) for i in range(120)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"], r["n_deleted"]) for r in got) == direct_search(rows, 3, range(len(rows)))


def test_copies_on_one_line_go(spark):
    long, chinese = "one line with more than eight words in it", "这是一行没有空格的文字"
    rows = [(1, long), (2, long), (3, chinese), (4, chinese), (5, "few words"), (6, "few words"), (7, f"new\n{long}\nend")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        1: long, 2: "", 3: chinese, 4: "", 5: "few words", 6: "few words", 7: "new\nend"}


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc\nd"), (None, "a\nb\nc\nd"), (2, "q")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "", 3, 3), (1, "", 3, 3), (None, "a\nb\nc\nd", 4, 0), (None, "a\nb\nc\nd", 4, 0), (2, "q", 1, 0)], key=repr)


def test_text_of_very_many_lines(spark):
    n = 200_000
    lines = [f"line {i}" for i in range(n)]
    again = [x for i in range(0, n, 10) for x in (*lines[i : i + 4], f"new {i}")]  # four old lines, then a new one
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(again))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert got[1]["text"] == docs.first()["text"] and got[2]["n_deleted"] == 4 * n // 10
    assert got[2]["text"] == "\n".join(f"new {i}" for i in range(0, n, 10))


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
