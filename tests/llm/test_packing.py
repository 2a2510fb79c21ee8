"""Packing as an exact round trip against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tripsense.llm.packing import pack_documents, piece_lengths

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_add_up():
    assert piece_lengths(2 * 8 + 7, 8) == [8, 8, 4, 2, 1]
    assert piece_lengths(8, 8) == [8]


def test_pieces_rebuild_every_document(spark, sf_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").take(150)]
    # Made-up texts with unusual white space, special token strings and symbols.
    rows += [(-1, None), (-2, ""), (-3, "a  b  c\n\n d  e　 f\t"), (-4, "x<|endoftext|> y <|endoftext|>"),
             (-5, "💡 it's 12 34  \x85 ½ é è́ \x1c z"), (-6, " "), (-7, "word " * 5000), (None, "no id"), (-2, "")]
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, length int")
    pieces = pack_documents(docs, FILE, longest=256).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    tokenizer = Tokenizer.from_file(FILE)
    expected = {}
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    got = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["offset"] == 0 and p["length"] & (p["length"] - 1) == 0 and len(p["ids"]) == 4 * p["length"]
        got.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    got.pop(-2), expected.pop(-2)  # two equal rows of one id, one token each
    assert got == {k: v[0] for k, v in expected.items()}
    assert sum(p["doc_id"] == -2 for p in pieces) == 2
