"""Text measures against a direct count, and the freedom of the rules' order."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripsense.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_count(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = text.split("\n")
    dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_matches_direct_count(spark):
    rng = random.Random(4)  # made-up texts
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(rng.choice([3, 12, 200]))], k=rng.randint(0, 120))))
            for i in range(80)]
    rows += [(90, None), (91, ""), (92, " \n\t"), (93, "a\nb\na\n\n \n \na b"), (94, "é 💡 #é| \x1c x"), (95, "a b c a b c"),
             (96, "x y " * 3000), (None, "a"), (97, "a b"), (97, "a b"), (98, "  lead and trail  ")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, words string")
    got = quality_rules.apply_rules(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(((r["doc_id"], *(r[c] for c in columns)) for r in got), key=repr) == sorted(
        ((i, *direct_count(t)) for i, t in rows), key=repr)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_order_does_not_change_the_verdict(spark, monkeypatch, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    verdicts = []
    for order in (quality_rules.RULES, quality_rules.RULES[::-1]):
        monkeypatch.setattr(quality_rules, "cascade_order", lambda rows, rules, order=order: list(order))
        verdicts.append(sorted(map(tuple, quality_rules.apply_rules(docs).select("doc_id", "kept").collect())))
    assert verdicts[0] == verdicts[1]


def test_cheap_and_selective_rules_come_first(spark):
    docs = spark.createDataFrame([(i, f"made-up text {i} " * 200) for i in range(200)], "doc_id long, text string")
    never = quality_rules.Rule("never", "n_words < 0")
    slow = quality_rules.Rule("slow", "length(regexp_replace(upper(text), '[AEIOU]', '--')) > 0")
    half = quality_rules.Rule("slow and for half", "length(regexp_replace(lower(text), '[aeiou]', '--')) % 2 = doc_id % 2")
    cheap = quality_rules.Rule("cheap", "n_words > 0")
    assert quality_rules.cascade_order(docs, [never, half, slow, cheap]) == [cheap, slow, half, never]


def test_empty_table(spark):
    assert quality_rules.apply_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_windows_that_share_most_of_their_hash_are_not_equal(spark):
    # Made-up words; the hashes of the first two windows of "b c" differ in their top 20 bits alone.
    text = "w1357467 b c w5477131 b c" + " f" * 530_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.measured(docs).first()["n_repeat_words"] == 530_000
