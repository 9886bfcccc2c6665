"""Web archives: WARC records packed in ZIP files and read back by ranges.

An archive is a ZIP file of stored members: ``archive/data.warc.gz``, one gzip
member per record, and ``indexes/index.jsonl``, a line per record with its offset
and length.  The reader finds the members through the central directory, with its
ZIP64 forms, and reads only the ranges it needs; nothing is unpacked.

Spark lists the archives, cuts their records into ranges of bounded size and reads
these in parallel, so one huge archive is no larger task than many small ones.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.tables import stored
from roster.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES, RANGE_BYTES, PART = 32 << 20, 8 << 20, 1 << 14
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


# --- writing


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response record with the payload, or a revisit record with its HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page(page_id),
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **({"WARC-Refers-To": _page(refers_to), "WARC-Profile": SAME_PAYLOAD} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _packed(records: list[bytes], index: list[str]) -> bytes:
    """The ZIP file, without its last byte: a line feed as comment, which the text writer adds."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(zipfile.ZipInfo(RECORDS), b"".join(records))
        archive.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        archive.comment = b"\n"
    return out.getvalue()[:-1]


def _archives(batches: Iterator[pa.RecordBatch], archive_bytes: int) -> Iterator[pa.RecordBatch]:
    records: list[bytes] = []
    index: list[str] = []
    at = 0

    def full() -> pa.RecordBatch:
        nonlocal at
        batch = pa.RecordBatch.from_arrays([pa.array([_packed(records, index)], pa.binary())], ["value"])
        records.clear()
        index.clear()
        at = 0
        return batch

    for batch in batches:
        for page_id, url, payload, response in zip(*batch.columns, strict=True):
            page, first = page_id.as_py(), response.as_py()
            record = warc_record(page, url.as_py(), payload.as_py(), first, first is not None and first != page)
            packer = zlib.compressobj(1, zlib.DEFLATED, 31)
            records.append(packer.compress(record) + packer.flush())
            index.append(json.dumps({"id": page, "offset": at, "length": len(records[-1])}) + "\n")
            at += len(records[-1])
            if at >= archive_bytes:
                yield full()
    if records:
        yield full()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to archives in ``folder``.

    Of pages with equal payloads the one with the largest id is stored; the others
    refer to it.  Null html is an empty payload.  Spark's text writer commits the
    files, so a lost or repeated task leaves none half written.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    digests = rows.groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    shared = stored(digests.where("n > 1").select("digest", "response"), "shared-payloads")
    marked = rows.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left").select("page_id", "url", "payload", "response")
    files = marked.mapInArrow(lambda batches: _archives(batches, archive_bytes), "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


# --- reading


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members in the central directory, found from the end of the file."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("no end of a ZIP directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    locator = file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, int.from_bytes(locator[8:16], "little")), 32)
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        method, packed, whole, name, extra, comment = struct.unpack_from("<10xH8xLLHHH", directory, at)
        (header,) = struct.unpack_from("<L", directory, at + 42)
        fields = directory[at + 46 + name : at + 46 + name + extra]
        while len(fields) >= 4:
            kind, n = struct.unpack_from("<HH", fields)
            if kind == 1:  # the values that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", fields, 4))
                whole, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (whole, packed, header))
            fields = fields[4 + n :]
        members.append(Member(directory[at + 46 : at + 46 + name].decode("utf-8", "replace"), method, packed, header))
        at += 46 + name + extra + comment
    return members


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin, after its local header."""
    if member.method:
        raise ValueError(f"{member.name} is compressed, not stored")
    name, extra = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name + extra


def open_file(path: str) -> pa.NativeFile:
    """Open for range reads on any store that Arrow knows."""
    if "://" not in path:
        path = "file://" + re.sub(r"^file:/*", "/", path)
    store, inner = pyarrow.fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _record_ranges(batches: Iterator[pa.RecordBatch], range_bytes: int) -> Iterator[pa.RecordBatch]:
    """(path, start, length) of runs of whole records; a member without index is one run."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_file(path) as file:
                members = {m.name: m for m in zip_members(file)}
                runs: list[list[int]] = []
                start = member_start(file, members[RECORDS])
                if INDEX in members:
                    lines = file.read_at(members[INDEX].size, member_start(file, members[INDEX]))
                    for entry in map(json.loads, lines.splitlines()):
                        if not runs or runs[-1][1] + entry["length"] > range_bytes:
                            runs.append([start + entry["offset"], 0])
                        runs[-1][1] += entry["length"]
                else:
                    runs.append([start, members[RECORDS].size])
            yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "start": [r[0] for r in runs], "length": [r[1] for r in runs]})


def parse_record(record: bytes) -> dict[str, object]:
    """The columns of ``RECORD_SCHEMA`` from one record; a stored payload is measured, a revisit's is taken from its headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(i) if (i := fields.get(name, "")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "refers_to": page("WARC-Refers-To"),
    }


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in map(str.split, RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            with open_file(path) as file:
                packed, at, rows = memoryview(file.read_at(length, start)), 0, []
            while at < length:
                unpack, record = zlib.decompressobj(31), b""
                while not unpack.eof:
                    part = packed[at : at + PART]
                    record += unpack.decompress(part)
                    at += len(part) - len(unpack.unused_data)
                rows.append(parse_record(record))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives in ``folder``, in the columns of ``RECORD_SCHEMA``; none gives no rows."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // range_bytes + 1
    found = files.select("path").mapInArrow(lambda b: _record_ranges(b, range_bytes), "path string, start long, length long")
    return found.repartition(tasks).mapInArrow(_records, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared folder and read their records."""
    folder = f"{run_dir(pages.sparkSession, 'archives')}/warc"
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
