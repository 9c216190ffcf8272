"""Web archives without repeated payloads: records whose payload is stored elsewhere become revisits.

Archives are ``.warc.gz`` files with one gzip member per record. A response
record holds an HTTP header and the payload; a revisit record keeps the header,
which states the full payload's length, and names the response that has it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm import files
from wxarchive.llm.tasks import map_batches
from wxarchive.plans.workspace import fresh_path, saved

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "archive string, offset long, record_id string, key long, url string, date string, digest string, payload_bytes long"


def _header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; absent values are left out, and values stay on one line."""
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def _member(kind: str, fields: dict[str, object], payload: bytes | None, payload_bytes: int) -> bytes:
    """One compressed record; ``payload`` None for a revisit."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes})
    block = http + (payload or b"")
    head = _header("WARC/1.1", {"WARC-Type": kind, **fields, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _read_header(stream) -> dict[str, str]:
    """The fields of a header block, its first line under the empty name; {} at the end of the file."""
    fields: dict[str, str] = {}
    while line := stream.readline().strip():
        name, _, value = (b":" + line if not fields else line).partition(b":")
        fields[name.decode()] = value.decode().strip()
    return fields


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record of an archive."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while fields := _read_header(plain):
            end = plain.tell() + int(fields["Content-Length"])
            http = _read_header(plain)
            payload = plain.read(end - plain.tell())
            plain.read(4)
            yield fields, http, payload


def write_archives(records: DataFrame, key: str, url: str, payload: str, folder: str | None = None) -> DataFrame:
    """Write every row as a response record and return the archives' header index.

    ``key`` is an integer id that later breaks ties, ``payload`` a string (stored
    in UTF-8) or binary; NULL payloads count as empty, NULL keys and addresses
    are left out of the header. Each task writes one archive. The index has one
    row per record, with the columns of :data:`INDEX`.
    """
    folder = folder or fresh_path(records.sparkSession, "warc", "crawl")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = None, None, 0
        for batch in batches:
            rows = []
            for k, address, body in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                record = f"<urn:uuid:{uuid.uuid4()}>"
                member = _member("response", {
                    "WARC-Record-ID": record, "WARC-Date": now, "WARC-Target-URI": address,
                    "WARC-Payload-Digest": f"sha1:{digest}", "X-Record-Key": k}, body, len(body))
                out.write(member)
                rows.append((path, at, record, k, address, now, digest, len(body)))
                at += len(member)
            yield _batch(rows, INDEX)
        if out is not None:
            out.close()

    rows = records.select(F.col(key).cast("long"), F.col(url).cast("string"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")))
    return saved(map_batches(rows.toDF("key", "url", "payload"), write, INDEX), "warc-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = [x.split() for x in schema.split(", ")]
    values = zip(*rows) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[kind]) for v, (_, kind) in zip(values, columns)], [name for name, _ in columns])


def resolve_revisits(index: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Point each record with a repeated payload at the one record that keeps it.

    Adds ``refers_to``, a struct ``(key, record_id, url, date)``, NULL for records
    that stay responses. Of equal payloads of at least ``min_bytes`` the record
    with the largest key stays; smaller payloads all stay. Only headers are
    shuffled: one original per repeated digest is gathered with partial
    aggregation and written down, so the join that follows has plain exchanges,
    whose partitions adaptive execution splits where one payload is very common.
    """
    large = F.col("payload_bytes") >= min_bytes
    originals = saved(
        index.where(large).groupBy("digest")
        .agg(F.max(F.struct("key", "record_id", "url", "date")).alias("refers_to"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1).drop("copies"),
        "warc-originals",
    )
    joined = index.join(originals.withColumnRenamed("digest", "_digest"), large & (F.col("digest") == F.col("_digest")), "left")
    other = F.col("refers_to.record_id") != F.col("record_id")
    return joined.select(*index.columns, F.when(other, F.col("refers_to")).alias("refers_to"))


def write_deduplicated(resolved: DataFrame, folder: str | None = None) -> DataFrame:
    """Write archives with fresh headers, in which repeated payloads are revisit records.

    Each task goes through the records of some source archives in file order and
    copies the payloads that stay, one at a time. Returns one row per new
    archive: ``archive, records``.
    """
    folder = folder or fresh_path(resolved.sparkSession, "warc", "deduplicated")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, source, records, name = None, None, None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                original, payload = row["refers_to"], None
                fields = {
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
                    "WARC-Payload-Digest": f"sha1:{row['digest']}", "X-Record-Key": row["key"]}
                if original is None:
                    fields["WARC-Record-ID"] = row["record_id"]  # revisits name it
                    if row["archive"] != name:
                        name, source = row["archive"], files.read(row["archive"])
                    source.seek(row["offset"])
                    payload = next(read_records(source))[2]
                else:
                    fields |= {
                        "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": original["record_id"], "WARC-Refers-To-Target-URI": original["url"],
                        "WARC-Refers-To-Date": original["date"], "X-Refers-To-Key": original["key"]}
                out.write(_member("response" if original is None else "revisit", fields, payload, row["payload_bytes"]))
                records += 1
        if out is not None:
            out.close()
            yield _batch([(path, records)], "archive string, records long")

    archives = resolved.select("archive").distinct().count()
    ordered = resolved.repartition(max(1, archives), "archive").sortWithinPartitions("archive", "offset")
    return saved(map_batches(ordered, write, "archive string, records long"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives back: ``key, record_type, url, payload_bytes, payload_digest, refers_to, payload``.

    ``refers_to`` is the key of the response that a revisit names, and a revisit's
    ``payload`` is NULL; length and digest are those of the full payload. A
    response whose payload does not match its digest is an error.
    """
    schema = "key long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = lambda x: None if x is None else int(x)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            for fields, http, payload in read_records(files.read(path)):
                kind, digest = fields["WARC-Type"], fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"{path}: payload of {fields['WARC-Record-ID']} does not match its digest")
                rows.append({
                    "key": whole(fields.get("X-Record-Key")), "record_type": kind, "url": fields.get("WARC-Target-URI"),
                    "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                    "refers_to": whole(fields.get("X-Refers-To-Key")), "payload": payload if kind == "response" else None})
                size += len(payload)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, to)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, to)

    to = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return map_batches(archives.select("archive").repartition(max(1, archives.count())), read, schema)
