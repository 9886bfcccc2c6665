"""Web archives: written, opened by another ZIP reader, and read back."""

import base64
import hashlib
import io
import os
import zipfile

import pyarrow as pa

from roster.llm import archives
from roster.session import run_dir


def test_round_trip(spark):
    rows = [(1, "http://a/b c", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{run_dir(spark, 'archive-test')}/warc"
    archives.write_archives(pages, folder, archive_bytes=200)
    found = {x["page_id"]: x for x in archives.read_archives(spark, folder, range_bytes=50).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: x["refers_to"] for p, x in found.items()} == {1: 2, 2: None, 3: 4, 4: None, None: None}
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.startswith("part-") and os.path.getsize(path):  # a task without pages leaves an empty file
            assert zipfile.ZipFile(path).testzip() is None


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("first", b"a" * 50)
        file.writestr("second", b"b" * 70)
    file = pa.BufferReader(out.getvalue())
    first, second = archives.zip_members(file)
    assert (second.name, second.size) == ("second", 70)
    assert file.read_at(70, archives.member_start(file, second)) == b"b" * 70
