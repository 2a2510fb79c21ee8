"""Web archives with a two-level capture index.

Pages become WARC records, each its own gzip member, so that one record can be read alone. Records
whose payload another record already holds are revisits without a body. The index sorts the captures
by URL with the host reversed, so that one site's captures lie together, and keeps them in compressed
blocks; a small directory holds each block's first and last key. A search reads the directory, then the
blocks that can hold the key, finds the captures there by bisection and reads just their bytes.

Archive files are written and read through ``pyarrow.fs``, so a folder may lie on any file system that
pyarrow reaches from the executors. A file is named by the task attempt that wrote it; only finished
attempts enter the index, so a lost executor leaves no half-written record in it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures in one block of the index.
BLOCK_CAPTURES = 2000
#: Bytes from which an archive file is closed and the next begun.
FILE_BYTES = 1 << 30

_CAPTURE = "key string, url string, page_id long, file string, at long, size long"
_RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's parts from last to first, then path and query.

    Case of scheme and host, a leading ``www.``, user names and fragments do not matter.
    """
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def _header(fields: list[tuple[str, object]]) -> bytes:
    clean = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields if v is not None)
    return ("WARC/1.1\r\n" + clean + "\r\n").encode()


def _record(row: dict, record_id: str, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["first_page"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = _header([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{record_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Page-ID", row["page_id"]), ("WARC-Refers-To-Page-ID", row["first_page"]),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ])
    return head + block + b"\r\n\r\n"


def _write_files(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            captures = []
            for i in range(batch.num_rows):
                row = {n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = zlib.compress(_record(row, uuid.uuid5(uuid.NAMESPACE_OID, f"{name}:{at}"), date), 1, 31)
                out.write(data)
                captures.append({"key": url_key(row["url"]), "url": row["url"], "page_id": row["page_id"],
                                 "file": name, "at": at, "size": len(data)})
                at += len(data)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(captures, pa.schema([
                ("key", pa.string()), ("url", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                ("at", pa.int64()), ("size", pa.int64())]))
        if out is not None:
            out.close()

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted captures in compressed blocks of one JSON line each."""
    schema = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("captures", pa.binary())])

    def block(rows: list[dict]) -> pa.RecordBatch:
        lines = "\n".join(json.dumps(r, ensure_ascii=False) for r in rows).encode()
        return pa.RecordBatch.from_pylist(
            [{"first_key": rows[0]["key"], "last_key": rows[-1]["key"], "captures": zlib.compress(lines)}], schema)

    held: list[dict] = []
    for batch in batches:
        held += batch.to_pylist()
        while len(held) >= BLOCK_CAPTURES:
            yield block(held[:BLOCK_CAPTURES])
            held = held[BLOCK_CAPTURES:]
    if held:
        yield block(held)


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under the new ``folder``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, that with the largest page id is the
    response and the others revisit it; repeated rows of that largest id are responses too, and so are
    payloads whose page ids are all null. A null html is an empty payload. Other columns are ignored.
    ``date`` (now by default) is the date of the records. Makes ``archive``, ``blocks`` and ``directory``.
    """
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    largest = (
        rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1 and largest is not null")
    )
    captures = (
        rows.join(largest, "digest", "left")
        .select("page_id", "url", "html",
                F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).alias("first_page"))
        .mapInArrow(_write_files(f"{folder}/archive", stamp), _CAPTURE)
    )
    captures.write.parquet(f"{folder}/captures")
    spark = pages.sparkSession
    written = spark.read.parquet(f"{folder}/captures")
    order = ("key", "file", "at")
    written.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _blocks, "first_key string, last_key string, captures binary",
    ).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.select("first_key", "last_key", "block").write.parquet(f"{folder}/directory")


def _captures_of_blocks(wanted: list[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                rows = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
                if wanted is not None:
                    keys = [r["key"] for r in rows]
                    rows = [r for k in wanted for r in rows[bisect_left(keys, k) : bisect_right(keys, k)]]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("key", pa.string()), ("url", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                    ("at", pa.int64()), ("size", pa.int64())]))

    return run


def parse_record(data: bytes) -> dict:
    """Fields of one record; the payload of a revisit is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    revisit = fields["WARC-Type"] == "revisit"

    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": number("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": sizes[0],
        "refers_to": number("WARC-Refers-To-Page-ID"), "payload": None if revisit else payload,
    }


def _read_records(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for file, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, store.open_input_file(f"{path}/{file}")
                rows.append(parse_record(zlib.decompress(source.read_at(size, at), 31)))
                held += rows[-1]["payload_bytes"]
                if held >= 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if source is not None:
            source.close()

    return run


def read_archive(spark: SparkSession, folder: str, urls: Iterable[str] | None = None) -> DataFrame:
    """Records of an archive that ``write_archive`` made: all, or every capture of the given URLs.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest`` (SHA-1 in base 32), ``payload_bytes`` (of
    the full payload, for revisits too), ``refers_to`` (page id that a revisit repeats) and ``payload`` (null for
    revisits). URLs match by ``url_key``; one that was never captured gives no row.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    wanted = None
    if urls is not None:
        wanted = sorted({url_key(u) for u in urls})
        holds = F.lit(False)
        for key in wanted:
            holds = holds | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
        blocks = blocks.join(spark.read.parquet(f"{folder}/directory").where(holds).select("block"), "block", "left_semi")
    captures = blocks.select("captures").mapInArrow(_captures_of_blocks(wanted), _CAPTURE)
    return (
        captures.repartitionByRange("file", "at").sortWithinPartitions("file", "at").select("file", "at", "size")
        .mapInArrow(_read_records(f"{folder}/archive"), _RECORD)
    )
