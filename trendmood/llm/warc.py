"""WARC archives: capture, one gzip member per record, and a sidecar offset index.

``capture`` writes records as whole-file gzip streams, the way a crawler appends them. ``normalise``
inflates each such stream once, from start to end, rewrites every record as a gzip member of its own
and writes an index with each member's offset and length next to the archive, so that any record
can be read alone. Records whose payload another record already holds become revisits without it.
``read`` returns the records of normalised archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import sys
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.llm.store import keep, partitions, read as read_table
from trendmood.session import run_dir, ship_with_functions

ship_with_functions(sys.modules[__name__])

ARCHIVE_BYTES = 64_000_000  # payload bytes after which an archive ends
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, number: str, key: int | None, uri: str, date: str, digest: str, size: int,
           payload: bytes = b"", refers: tuple[str, int | None] | None = None) -> bytes:
    """A WARC record around an HTTP response. A revisit keeps the response's head only."""
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if key is not None:
        head.append(f"X-Record-Key: {key}")
    if refers:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:uuid:{refers[0]}>"]
        if refers[1] is not None:
            head.append(f"X-Refers-To-Key: {refers[1]}")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream) -> dict[str, str] | None:
    """The named lines up to the next empty one; None at the end of the stream."""
    if not stream.readline():
        return None
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def parse(stream):
    """Yields the WARC headers, HTTP headers and payload of each record of an inflated stream."""
    while (head := _headers(stream)) is not None:
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        top, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.decode().lower().split(": ", 1) for line in top.split(b"\r\n")[1:])
        yield head, http, payload


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uuid(value: str) -> str:
    return value.removeprefix("<urn:uuid:").removesuffix(">")


def _safe(uri: str | None) -> str:
    """``uri`` with control characters and blanks percent-encoded, so that it stays on one line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "")


def capture(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (``key`` long, ``uri`` string, ``payload`` binary) as gzip streams.

    Returns one row per record: ``archive``, ``place`` in it, ``number`` (the record's UUID),
    ``key``, ``digest`` and ``size`` of its payload. A null payload counts as empty.
    """
    folder = run_dir(pages.sparkSession, "warc_captured")
    schema = pa.schema([("archive", pa.string()), ("place", pa.int32()), ("number", pa.string()), ("key", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])

    def run(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, written, rows = None, 0, []
        for batch in batches:
            for key, uri, payload in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if out is None:
                    name = uuid.uuid4().hex
                    raw = files.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    out, written = gzip.GzipFile("", "wb", 1, raw, 0), 0
                payload = payload or b""
                number, digest = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}/{len(rows)}")), digest_of(payload)
                out.write(record("response", number, key, _safe(uri), date, digest, len(payload), payload))
                rows.append((f"{folder}/{name}.warc.gz", len(rows), number, key, digest, len(payload)))
                written += len(payload)
                if written >= archive_bytes:
                    out.close()
                    raw.close()
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    out, rows = None, []
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = pages.select(F.col("key").cast("long"), "uri", F.col("payload").cast("binary"))
    return keep(columns.mapInArrow(run, "archive string, place int, number string, key long, digest string, size long"), "warc_records")


def normalise(records: DataFrame, least_revisit: int = 0) -> DataFrame:
    """Rewrite captured archives record by record, with a sidecar index for each.

    Of records with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    key stays a response (rows without a key come last; equal keys: the first written), and the
    others revisit it. Returns one row per archive: ``archive``, ``index`` and ``n_records``.
    """
    spark = records.sparkSession
    folder = run_dir(spark, "warc_normalised")
    rank = F.struct(F.col("key").isNull().alias("none"), "key", "archive", "place", "number")
    firsts = records.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.min(rank).alias("first"))
    plan = records.join(firsts, "digest", "left").select(
        "archive", "place",
        F.when(F.col("first.number") != F.col("number"), F.col("first.number")).alias("refers"),
        F.col("first.key").alias("refers_key"),
    )

    def run(table: pa.Table) -> pa.Table:
        source = table.column("archive")[0].as_py()
        table = table.sort_by("place")
        refers = zip(table.column("refers").to_pylist(), table.column("refers_key").to_pylist())
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, offset, lines = uuid.uuid4().hex, 0, []
        with files.open_input_stream(fs.FileSystem.from_uri(source)[1], compression=None) as raw, \
                gzip.GzipFile(fileobj=raw) as inflated, files.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out:
            for (head, http, payload), (first, first_key) in zip(parse(inflated), refers, strict=True):
                key = head.get("x-record-key")
                member = gzip.compress(record(
                    "revisit" if first else "response", _uuid(head["warc-record-id"]), None if key is None else int(key),
                    head["warc-target-uri"], head["warc-date"], head["warc-payload-digest"].removeprefix("sha1:"),
                    int(http["content-length"]), b"" if first else payload, (first, first_key) if first else None,
                ), 6, mtime=0)
                out.write(member)
                lines.append(json.dumps({"offset": offset, "length": len(member), "id": _uuid(head["warc-record-id"]), "uri": head["warc-target-uri"]}))
                offset += len(member)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write("".join(f"{line}\n" for line in lines).encode())
        return pa.table({"archive": [f"{folder}/{name}.warc.gz"], "index": [f"{folder}/{name}.index"], "n_records": pa.array([len(lines)], pa.int64())})

    grouped = plan.repartition(4 * partitions(spark), "archive").groupBy("archive")
    return keep(grouped.applyInArrow(run, "archive string, index string, n_records long"), "warc_archives")


def read_at(archive: str, offset: int, length: int):
    """The one record at a place that an index names."""
    files, path = fs.FileSystem.from_uri(archive)
    with files.open_input_file(path) as file:
        file.seek(offset)
        return next(parse(gzip.GzipFile(fileobj=pa.BufferReader(file.read(length)))))


def read(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, found through their indexes.

    ``size`` and ``digest`` describe the full payload: computed from the payload read for a
    response, taken from the headers for a revisit, whose ``payload`` is null.
    """
    schema = "key long, uri string, record_type string, refers_to long, digest string, size long, payload binary"
    fields = ["key", "uri", "record_type", "refers_to", "digest", "size", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def run(batches):
        number = lambda value: None if value is None else int(value)
        for batch in batches:
            for archive, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, path = fs.FileSystem.from_uri(archive)
                with files.open_input_stream(fs.FileSystem.from_uri(index)[1]) as file:
                    lengths = [json.loads(line)["length"] for line in file.read().splitlines()]
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as file:
                    for length in lengths:
                        head, http, payload = next(parse(gzip.GzipFile(fileobj=pa.BufferReader(file.read(length)))))
                        whole = head["warc-type"] == "response"
                        rows.append((
                            number(head.get("x-record-key")), head["warc-target-uri"], head["warc-type"], number(head.get("x-refers-to-key")),
                            digest_of(payload) if whole else head["warc-payload-digest"].removeprefix("sha1:"),
                            len(payload) if whole else int(http["content-length"]), payload if whole else None,
                        ))
                        held += len(payload)
                        if held > 8_000_000 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=fields)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=fields)

    files = archives.select("archive", "index")
    return files.repartition(4 * partitions(archives.sparkSession)).mapInArrow(run, schema)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every stored page, normalise the archives and read them back: payload size and
    digest of each page, and which page's payload it repeats."""
    pages = read_table(spark, base_dir, "pages").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    )
    return read(normalise(capture(pages))).select(
        F.col("key").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
