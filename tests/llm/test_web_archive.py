"""ZIP packages of WARC records: exact round trips, foreign ZIP files, ZIP64, and records without an index.

All pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import zipfile

import pyarrow as pa
import pytest

from policyflow.llm import web_archive


def _pages() -> list[tuple]:
    chance = random.Random(4)
    long = ["".join(chance.choices("ab<>é\r\n ", k=1500)) for _ in range(3)]
    texts = [None, "", "short", "short", long[0], long[0], long[1], long[0], long[2] * 40, "\r\n\r\nWARC/1.1\r\n", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000]
    return [(i * 3, f"http://a.example/{i} ü\r\nx", text, "other") for i, text in enumerate(texts)] + [(900 + i, None, long[1], None) for i in range(40)]


@pytest.mark.parametrize("limit", [1, 3000, 1 << 30])
def test_pages_come_back(spark, tmp_path, limit):
    rows = _pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    packages = web_archive.write_packages(web_archive.refer_to_copies(pages), str(tmp_path / "out"), package_bytes=limit)
    assert packages.agg({"records": "sum"}).first()[0] == len(rows)
    found = {r["record_id"]: r for r in web_archive.read_packages(packages, range_bytes=limit).collect()}
    assert len(found) == len(rows)
    whole = {}
    for page_id, _, html, _ in rows:
        whole[html] = max(page_id, whole.get(html, 0))
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        row = found[f"urn:page:{page_id}"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if len(data) >= 1000 and whole[html] != page_id:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"urn:page:{whole[html]}", None)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, data)


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    packages = web_archive.write_packages(web_archive.refer_to_copies(pages), str(tmp_path / "out"))
    assert web_archive.read_packages(packages).count() == 0


@pytest.mark.parametrize("before", [b"", b"#!/bin/sh\n"])
@pytest.mark.parametrize("comment", [b"", b"PK\5\6 is no end" + bytes(30)])
@pytest.mark.parametrize("zip64", [False, True])
def test_members_of_foreign_packages(monkeypatch, before, comment, zip64):
    if zip64:  # every size and offset then needs 64 bits
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)
    data = io.BytesIO()
    data.write(before)
    with zipfile.ZipFile(data, "a") as package:
        package.comment = comment
        for i in range(3):
            package.writestr(f"archive/ä{i}.warc", b"payload %d" % i * i)
    for whole in (data.getvalue(), b"moved" + data.getvalue()):  # bytes put before a finished file shift its offsets
        source = pa.BufferReader(whole)
        members = web_archive.zip_members(source)
        assert [(x.name, source.read_at(x.size, x.start)) for x in members] == [(f"archive/ä{i}.warc", b"payload %d" % i * i) for i in range(3)]


def test_unusable_packages():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc", b"x" * 100)
    with pytest.raises(ValueError, match="compressed"):
        web_archive.zip_members(pa.BufferReader(data.getvalue()))
    with pytest.raises(ValueError, match="not a ZIP"):
        web_archive.zip_members(pa.BufferReader(b"PK\5\6 but nothing more"))


def test_plain_records_without_an_index(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nab\r\n\r\n"
    path = os.path.join(tmp_path, "plain.zip")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", b"".join(record % i for i in range(5)))
    found = web_archive.read_packages(spark.createDataFrame([(path,)], "package string")).collect()
    assert [(r["record_id"], bytes(r["payload"])) for r in found] == [(f"urn:x:{i}", b"ab") for i in range(5)]
