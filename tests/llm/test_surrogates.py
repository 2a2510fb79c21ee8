"""Surrogates keep form, distinctness and coreference, and leave no entity behind."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tripsense.llm import surrogates


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


# All personal data here is made up for the test.
ENTITIES = ["ana.12@mail7.example.com", "Ana.12@Mail7.example.com", "bo@mail7.example.com", "+1 (017) 555-7713",
            "97.51.17.173", "4539 1488 0343 6467", "4539148803436467", "9807915762804490", "Mrs. Anna Smith", "Mr Tom Reed",
            "г-жа Анна Белова", "04dbebab91ab85687d33eeaaf9ac699e1188f962", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]


def test_form_distinctness_and_coreference(spark):
    rows = [(i, f"Before {e}, after {e}.") for i, e in enumerate(ENTITIES)]
    rows += [(50, " | ".join(ENTITIES)), (51, "no data 12 3.5"), (52, None), (53, ""), (54, ENTITIES[4]), (None, ENTITIES[4])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, entity int")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    whole = got[50]["text"].split(" | ")
    assert [got[i]["text"] for i in range(len(ENTITIES))] == [f"Before {s}, after {s}." for s in whole]
    assert not any(e in (r["text"] or "") for r in got.values() for e in ENTITIES)
    assert len(set(whole)) == len(whole)
    assert whole[0].lower() == whole[1].lower() and whole[0].split("@")[1] == whole[2].split("@")[1]
    assert re.sub(" ", "", whole[5]) == whole[6] and luhn(whole[5]) == luhn(ENTITIES[5]) == 0
    assert luhn(whole[7]) == luhn(ENTITIES[7])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", whole[3]) and re.fullmatch(r"[0-9a-f]{40}", whole[11])
    assert whole[8].startswith("Mrs. ") and whole[8].split()[1] in surrogates.GIVEN_NAMES["latin", "female"]
    assert whole[9].split()[1] in surrogates.GIVEN_NAMES["latin", "male"]
    assert whole[10].split()[1] in surrogates.GIVEN_NAMES["cyrillic", "female"]
    assert got[51]["text"] == "no data 12 3.5" and got[52]["text"] is None and got[53]["text"] == ""
    assert got[54]["text"] == got[None]["text"] == whole[4] and got[50]["n_replaced"] == len(ENTITIES)


def test_collisions_are_drawn_again(spark, monkeypatch):
    # Few possible names, so that many entities draw the same one at first.
    monkeypatch.setitem(surrogates.FAMILY_SYLLABLES, "latin", ["ba", "den", "far"])
    names = spark.range(150).select(F.concat(F.lit("Mr. A"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
                                    .alias("entity"))
    table = surrogates.surrogate_table(names, "key")
    assert table.select("surrogate").distinct().count() == table.count() == 150


def test_addresses_in_any_script_are_replaced(spark):
    # Made-up addresses; the last three have few or no letters and digits to draw anew.
    names = ["Γιώργος", "محمد", "王小明", "łął", "हिन्दी", "김철수", "Юлия", "٣٤٥"]
    mails = [f"{n}@{n}.example" for n in names] + ["王@王.王", "_@-.com", "__@-.com"] + [f"{c}@-.org" for c in "abcdefghijklmnopqrstuvwxyz"]
    docs = spark.createDataFrame([(i, f"to {m} now") for i, m in enumerate(mails)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(set(got.values())) == len(mails)
    for i in range(len(mails)):
        assert re.fullmatch(r"to \S+@\S+\.\w+ now", got[i]) and got[i] not in {f"to {m} now" for m in mails}
    for i, name in enumerate(names):
        assert name not in got[i] and name.lower() not in got[i]
    assert re.match(r"to [α-ω]", got[0].lower()) and re.match(r"to [\u0600-\u06ff]{4}@", got[1])


def test_empty_table(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").collect() == []
