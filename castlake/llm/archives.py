"""Converting legacy ARC web archives to WARC.

An ARC volume opens with a version block that names the fields of all later
header lines: five in version 1, ten in version 2.  Each header line ends with
the length of the captured response that follows.  Conversion keeps the
response and synthesises what WARC adds: record ids (the same on every run),
ISO timestamps, record types and SHA-1 digests.  Of captures with the same
payload one is kept as a response; the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.staging import stored
from castlake.sources.workspace import run_dir

VOLUME_BYTES = 4_000_000
FILE_BYTES = 64_000_000  # about as much goes into one WARC file, before compression
KEY_HEADER = b"X-Record-Key"
FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, kind string, uri string, ip string, date string, key long, head binary, payload binary, "
          "payload_bytes long, digest string")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_volume(name: str, captures: list[tuple[int | None, str, bytes]], date: str, version: int = 1) -> bytes:
    """An ARC volume of (key, url, html) captures, each as an HTTP response."""
    fields = f"{version} 0 castlake\n{FIELDS[version]}\n\n".encode()
    out = io.BytesIO()
    middle = "" if version == 1 else " 200 - - 0 -"
    name = f"{name}.arc"
    out.write(f"filedesc://{name} 0.0.0.0 {date} text/plain{middle} {len(fields)}\n".encode() + fields)
    for key, url, html in captures:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n" % len(html)
        if key is not None:
            head += KEY_HEADER + b": %d\r\n" % key
        url = "".join((url or "about:blank").split("\n"))
        out.write(f"{url} 0.0.0.0 {date} text/html{middle} {len(head) + 2 + len(html)}\n".encode())
        out.write(head + b"\r\n" + html + b"\n")
    return out.getvalue()


def arc_entries(content: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """Offset, header fields (url, ip, date, type, ..., length) and body of every record of a volume."""
    if content[:2] == b"\x1f\x8b":
        content = b"".join(inflated(content))
    at, width = 0, 5
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc://"):
            version = int(content[end + 1:end + 2])
            if version not in FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            width = len(FIELDS[version].split())
        fields = line.rsplit(" ", width - 1)  # old crawlers left spaces in URLs
        length = int(fields[-1])
        yield at, fields, content[end + 1:end + 1 + length]
        at = end + 1 + length


def inflated(content: bytes, piece: int = 1 << 20) -> Iterator[bytes]:
    """The members of a gzip file, decompressed piece by piece."""
    while content:
        stream = zlib.decompressobj(31)
        yield stream.decompress(content, piece)
        while stream.unconsumed_tail:
            yield stream.decompress(stream.unconsumed_tail, piece)
        yield stream.flush()
        content = stream.unused_data


def http_parts(body: bytes) -> tuple[bytes, bytes, dict[bytes, bytes]]:
    """Head, payload and header fields of a captured response; no head if it isn't one."""
    if not body.startswith(b"HTTP/"):
        return b"", body, {}
    head, _, payload = body.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return head, payload, {k.strip().lower(): v.strip() for k, _, v in fields}


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += size(row) + 200
        if weight > VOLUME_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_RECORD = pa.schema([
    ("record_id", pa.string()), ("kind", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("key", pa.int64()), ("head", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("digest", pa.string())])


def arc_volumes(pages: DataFrame, key: str, url: str, html: str, date: str = "20000101000000",
                version: int = 1) -> DataFrame:
    """``pages`` as ARC volumes of a few megabytes: path and content, like Spark's binary file source."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count, held, weight = TaskContext.get().partitionId(), 0, [], 0

        def volume() -> pa.RecordBatch:
            name = f"part-{part:05d}-{count:05d}"
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([arc_volume(name, held, date, version)], pa.binary())], ["path", "content"])

        for batch in batches:
            for k, u, h in zip(*(batch.column(i) for i in range(3))):
                body = (h.as_py() or "").encode()
                held.append((k.as_py(), u.as_py(), body))
                weight += len(body)
                if weight > VOLUME_BYTES:
                    yield volume()
                    count, held, weight = count + 1, [], 0
        if held:
            yield volume()

    columns = pages.select(F.col(key).cast("long"), F.col(url).cast("string"), F.col(html).cast("string"))
    return columns.mapInArrow(write, "path string, content binary")


def arc_records(volumes: DataFrame) -> DataFrame:
    """The records of ARC volumes (path, content)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, content in zip(batch.column("path"), batch.column("content")):
                    name = path.as_py().rsplit("/", 1)[-1]
                    for at, fields, body in arc_entries(content.as_py()):
                        head, payload, http = http_parts(body)
                        info = fields[0].startswith("filedesc://")
                        stamp = fields[2].ljust(14, "0")
                        date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                        own = http.get(KEY_HEADER.lower())
                        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
                               "warcinfo" if info else "response" if head else "resource", fields[0], fields[1], date,
                               int(own) if own else None, head, payload, len(payload), payload_digest(payload))

        yield from _batches(rows(), _RECORD, lambda r: len(r[7] or b""))

    return volumes.select("path", "content").mapInArrow(read, RECORD)


def _warc_record(column: pa.Array) -> pa.Array:
    """The bytes of WARC records, without the two line breaks at their end."""
    out = []
    for r in column.to_pylist():
        lines = ["WARC/1.1", f"WARC-Type: {'revisit' if r['refers_to'] else r['kind']}",
                 f"WARC-Record-ID: <{r['record_id']}>", f"WARC-Date: {r['date']}"]
        if r["kind"] == "warcinfo":
            lines += [f"WARC-Filename: {r['uri'][11:]}", "Content-Type: application/warc-fields"]
            block = b"software: castlake\r\nformat: WARC File Format 1.1\r\n"
        else:
            lines += [f"WARC-Target-URI: {r['uri']}", f"WARC-Payload-Digest: sha1:{r['digest']}"]
            if r["ip"] != "0.0.0.0":
                lines.append(f"WARC-IP-Address: {r['ip']}")
            if r["refers_to"]:
                lines += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <{r['refers_to']}>"]
            lines.append("Content-Type: " + ("application/http; msgtype=response" if r["head"] else "text/html"))
            block = (r["head"] + b"\r\n\r\n" if r["head"] else b"") + (b"" if r["refers_to"] else r["payload"])
        lines += [f"WARC-Block-Digest: sha1:{payload_digest(block)}", f"Content-Length: {len(block)}"]
        out.append("\r\n".join(lines).encode() + b"\r\n\r\n" + block)
    return pa.array(out, pa.binary())


def convert_arcs(volumes: DataFrame, path: str, smallest: int = 0) -> None:
    """Write the records of ARC ``volumes`` as compressed WARC files under ``path``.

    Of captures with equal payloads of at least ``smallest`` bytes the one with
    the smallest key (none: last) stays a response.  The volumes are parsed once
    and their records stored, so that ids and digests belong together however
    often a task runs.  Only ids and digests are grouped.
    """
    records = stored(arc_records(volumes), "arc-records", compression="zstd")
    index = records.where("kind <> 'warcinfo'").where(F.col("payload_bytes") >= smallest)
    place = F.struct(F.col("key").isNull().alias("last"), "key", "record_id")
    firsts = index.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = index.join(firsts, "digest").where("record_id <> first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"))
    size = records.agg(F.avg("payload_bytes")).first()[0] or 0
    records = records.join(revisits, "record_id", "left")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload"))
    build = F.arrow_udf(_warc_record, "binary")
    block = build(F.struct("record_id", "kind", "uri", "ip", "date", "digest", "head", payload.alias("payload"), "refers_to"))
    # A WARC record ends with two line breaks, which is what the text writer puts between rows.
    records.select(block.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", int(FILE_BYTES / (size + 1000)) + 1).text(path)


def warc_entries(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower case) and block of every record in a stream of bytes."""
    held = bytearray()
    pieces = iter(pieces)

    def fill(n: int) -> bool:
        while len(held) < n:
            if (more := next(pieces, None)) is None:
                return False
            held.extend(more)
        return True

    while True:
        end, seen = -1, 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(len(held) + 1):
                return
        lines = held[:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        if not fill(stop + 4):
            raise ValueError("WARC file ends within a record")
        yield fields, bytes(held[end + 4:stop])
        del held[:stop + 4]


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the WARC files under ``path``, digests checked.

    ``payload_bytes`` is the length of the full payload, also for revisits,
    which keep their response's header; ``refers_to`` is a record id.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("key", pa.int64()), ("payload_bytes", pa.int64()), ("digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for content in batch.column("content"):
                    for fields, block in warc_entries(inflated(content.as_py())):
                        kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")[5:]
                        if kind == "warcinfo":
                            continue
                        _, payload, http = http_parts(block)
                        size = len(payload) if kind != "revisit" else int(http.get(b"content-length", 0))
                        if kind != "revisit" and payload_digest(payload) != digest:
                            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                        own = http.get(KEY_HEADER.lower())
                        yield (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-refers-to", "").strip("<>") or None,
                               fields.get("warc-target-uri"), int(own) if own else None, size, digest)

        yield from _batches(rows(), schema, lambda r: 0)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "record_id string, record_type string, refers_to string, uri string, key long, "
                                  "payload_bytes long, digest string")


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                  smallest: int = 0) -> DataFrame:
    """Archive ``pages`` under the shared folder and return what reading the archive gives.

    Null pages have an empty payload.  Rows that agree in key and page are
    captures of their own.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "warc")
    convert_arcs(arc_volumes(pages, key, url, html), path, smallest)
    records = warc_records(spark, path)
    responses = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("response_key"))
    return records.join(responses, "refers_to", "left")
