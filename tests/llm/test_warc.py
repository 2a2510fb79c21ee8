"""Archives as an exact round trip, and the capture index."""

from __future__ import annotations

import base64
import hashlib

from tripsense.llm.warc import read_archive, url_key, write_archive
from tripsense.session import new_work_dir


def test_url_key():
    assert url_key("HTTPS://user@www.News.Example.com:8080/a/B?x=1#top") == "com,example,news:8080)/a/B?x=1"
    assert url_key(None) == ")/"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr("tripsense.llm.warc.BLOCK_CAPTURES", 3)
    # Made-up pages: equal payloads, record separators inside a payload, odd URLs, nulls, repeated rows.
    rows = [(i, f"http://site{i % 4}.example.org/p{i}", f"<p>page {i % 7} é</p>") for i in range(20)]
    rows += [(30, None, None), (31, "not a url\r\nWARC-Type: x", ""), (32, "http://[bad", "a\r\n\r\nWARC/1.1\r\n\r\nb"),
             (33, "http://big.example.org", "x" * 300_000), (None, "http://n.example.org", "<p>page 1 é</p>"),
             (34, "http://same.example.org/", "twice"), (34, "http://same.example.org/", "twice")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = new_work_dir(spark, "archive-test")
    write_archive(pages, folder)
    records = read_archive(spark, folder).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        other = max(same) if len([1 for r in rows if (r[2] or "") == (html or "")]) > 1 and max(same) != page_id else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, "response" if other is None else "revisit", digest, len(payload), other,
                         None if other is not None else payload))
    got = [(r["page_id"], r["record_type"], r["payload_digest"], r["payload_bytes"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"])) for r in records]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    found = read_archive(spark, folder, ["https://site1.example.org/p5", "http://www.big.example.org/", "http://none.org"])
    assert sorted(r["page_id"] for r in found.collect()) == [5, 33]


def test_empty_table(spark):
    folder = new_work_dir(spark, "archive-test")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archive(spark, folder).collect() == []
