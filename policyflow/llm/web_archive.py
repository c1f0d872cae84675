"""Web archives: WARC records in ZIP packages, written from pages and read in place.

A package stores a file of WARC records, each compressed by itself, and an
index with the place of every record. Nothing in it is compressed as a whole,
so a reader finds the members in the ZIP directory and reads ranges of records
where they lie; nothing is extracted. A large package is read by many tasks.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import json
import os
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.row_streams import over_rows
from policyflow.llm.token_counts import _opened
from policyflow.session import fresh_work_dir, materialize

#: A page whose payload has at least this many bytes is written once; later ones refer to it.
SHARED_BYTES = 1000
#: Bytes of records after which a task starts another package.
PACKAGE_BYTES = 1 << 30
#: Bytes of records that a task reads at once.
RANGE_BYTES = 8 << 20
#: Ranges that one task reads, one after another, once there are enough for all cores.
TASK_RANGES = 16

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ----- the ZIP directory ------------------------------------------------------------------------

@dataclass(frozen=True)
class Member:
    """A stored member of a package: its bytes are ``size`` bytes from ``start``."""

    name: str
    start: int
    size: int


def _directory(source: NativeFile) -> tuple[int, int, int]:
    """Where the central directory starts, its size, and how far the file is shifted by bytes before the ZIP data."""
    length = source.size()
    first = max(0, length - 22 - 0xFFFF)
    tail = source.read_at(length - first, first)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)  # the signature may also stand in the comment
    if at < 0:
        raise ValueError("not a ZIP file")
    size, start = struct.unpack("<2L", tail[at + 12:at + 20])
    end = first + at
    locator = source.read_at(20, end - 20) if end >= 20 else b""
    if locator[:4] == b"PK\6\7":  # ZIP64
        # Its own place is not sure in a shifted file; it stands right before the locator.
        record = source.read_at(56, end - 76)
        if record[:4] != b"PK\6\6":
            record = source.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        size, start = struct.unpack("<2Q", record[40:56])
        end -= 32 + struct.unpack("<Q", record[4:12])[0]
    return end - size, size, end - size - start


def zip_members(source: NativeFile) -> list[Member]:
    """The members of a ZIP file, ZIP64 included, from its directory. Compressed members can't be read in place."""
    start, size, shift = _directory(source)
    directory, at, members = source.read_at(size, start), 0, []
    while directory[at:at + 4] == b"PK\1\2":
        method = struct.unpack("<H", directory[at + 10:at + 12])[0]
        packed, full, name, extra, comment = struct.unpack("<2L3H", directory[at + 20:at + 34])
        offset = struct.unpack("<L", directory[at + 42:at + 46])[0]
        title = directory[at + 46:at + 46 + name].decode()
        fields = io.BytesIO(directory[at + 46 + name:at + 46 + name + extra])
        while len(head := fields.read(4)) == 4:
            kind, length = struct.unpack("<2H", head)
            values = io.BytesIO(fields.read(length))
            if kind == 1:  # 64-bit values, only of those that don't fit above
                full, packed, offset = (struct.unpack("<Q", values.read(8))[0] if x == 0xFFFFFFFF else x for x in (full, packed, offset))
        if method:
            raise ValueError(f"{title} is compressed, not stored")
        local = source.read_at(30, offset + shift)
        members.append(Member(title, offset + shift + 30 + sum(struct.unpack("<2H", local[26:30])), packed))
        at += 46 + name + extra + comment
    return members


# ----- writing ----------------------------------------------------------------------------------

def _header(fields: dict[str, str]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def _record(page: dict, date: str) -> bytes:
    """A page as a response record, or as a revisit record without its payload if it refers to another page."""
    payload = page["html"]
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
              "WARC-Target-URI": quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
    else:
        block += payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_header(fields) + block + b"\r\n\r\n") + packer.flush()


class _Sink(io.RawIOBase):
    """What ``zipfile`` needs of a stream that can't go back."""

    def __init__(self, out: NativeFile) -> None:
        self.out = out

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)


def refer_to_copies(pages: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``html`` (NULL: empty) and ``refers_to``.

    Of pages with equal payloads of ``shared_bytes`` or more, the one with
    the largest ``page_id`` is kept whole and the others refer to it.
    """
    keyed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html")) \
                 .withColumn("digest", F.when(F.length("html") >= shared_bytes, F.sha2("html", 256)))
    copied = materialize(keyed.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("whole"), F.count("*").alias("pages"))
                         .where("pages > 1").select("digest", "whole"), "copied-pages")
    whole = F.when(~F.col("page_id").eqNullSafe(F.col("whole")), F.col("whole"))
    return keyed.join(copied, "digest", "left").select("page_id", "url", "html", whole.alias("refers_to"))


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one WARC record per page (the columns of :func:`refer_to_copies`) to ZIP packages in ``folder``.

    Returns ``package`` (its path) and ``records``. Files that a failed task
    left are in no row.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(rows: Iterator[dict]) -> Iterator[dict]:
        page = next(rows, None)
        while page is not None:
            path, places, at = f"{folder}/{uuid.uuid4().hex}.zip", [], 0
            system, place = _opened(path)
            system.create_dir(place.rpartition("/")[0])
            with system.open_output_stream(place) as out, zipfile.ZipFile(_Sink(out), "w") as package:
                with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as archive:
                    while page is not None and at < package_bytes:
                        record = _record(page, date)
                        archive.write(record)
                        places.append((at, len(record)))
                        at += len(record)
                        page = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
                    for offset, length in places:
                        index.write((json.dumps({"filename": RECORDS, "offset": offset, "length": length}) + "\n").encode())
            yield {"package": path, "records": len(places)}

    return materialize(pages.mapInArrow(*over_rows(write, "package string, records long")), "packages")


# ----- reading ----------------------------------------------------------------------------------

def _ranges(rows: Iterator[dict], range_bytes: int) -> Iterator[dict]:
    """Stretches of whole records of each package, as its indexes tell; a file of records without an index is one stretch."""
    for row in rows:
        system, path = _opened(row["package"])
        with system.open_input_file(path) as source:
            members = zip_members(source)
            files = {x.name: x for x in members if re.search(r"\.warc(\.gz)?$", x.name)}
            indexed = set()
            for index in (x for x in members if x.name.endswith(".cdxj")):
                source.seek(index.start)
                lines = io.BufferedReader(_Part(source, index.size), 1 << 20)
                name, first, end = None, 0, 0
                for line in lines:
                    entry = json.loads(line[line.index(b"{"):])
                    start = int(entry["offset"])
                    if (entry["filename"], start) != (name, end) or end - first >= range_bytes:
                        if name:
                            yield row | {"start": files[name].start + first, "bytes": end - first}
                        name, first = entry["filename"], start
                        indexed.add(name)
                    end = start + int(entry["length"])
                if name:
                    yield row | {"start": files[name].start + first, "bytes": end - first}
            for name, member in files.items():
                if name not in indexed and member.size:
                    yield row | {"start": member.start, "bytes": member.size}


class _Part(io.RawIOBase):
    """The next ``size`` bytes of a file as a stream of their own."""

    def __init__(self, source: NativeFile, size: int) -> None:
        self.source, self.left = source, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self.source.read(min(len(buffer), self.left))
        buffer[:len(data)] = data
        self.left -= len(data)
        return len(data)


def _plain(stream: io.BufferedReader) -> Iterator[bytes]:
    """The stream's bytes, with any number of gzip members unpacked."""
    if stream.peek(2)[:2] != b"\x1f\x8b":
        yield from iter(lambda: stream.read(1 << 20), b"")
        return
    data = stream.read(1 << 20)
    while data:
        unpacker = zlib.decompressobj(wbits=31)
        while data and not unpacker.eof:
            yield unpacker.decompress(data)
            data = unpacker.unused_data or (b"" if unpacker.eof else stream.read(1 << 20))
        data = data or stream.read(1 << 20)


class _Text:
    """Reads lines and counted bytes from pieces of bytes."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.held = pieces, b""

    def until(self, mark: bytes) -> bytes | None:
        while (at := self.held.find(mark)) < 0:
            piece = next(self.pieces, None)
            if piece is None:
                return None
            self.held += piece
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, size: int) -> bytes:
        parts, missing = [self.held], size - len(self.held)
        while missing > 0:
            piece = next(self.pieces, None)
            if piece is None:
                raise ValueError("a record is cut off")
            parts.append(piece)
            missing -= len(piece)
        whole = b"".join(parts)
        found, self.held = whole[:size], whole[size:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def warc_records(stream: io.BufferedReader) -> Iterator[dict]:
    """The records of a WARC stream; ``payload`` is what follows the HTTP header, and None in a revisit record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hex) describe
    the whole payload: its own, or for a revisit that of the page it refers to.
    """
    text = _Text(_plain(stream))
    while (head := text.until(b"\r\n\r\n")) is not None:
        fields = _fields(head)
        block = text.take(int(fields["content-length"]))
        text.take(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(named).hex() if named else None
        revisit = fields["warc-type"] == "revisit"
        if not revisit and digest not in (None, actual := hashlib.sha1(payload).hexdigest()):
            raise ValueError(f"{fields['warc-record-id']} has the digest {actual}, not {digest}")
        yield {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"),
               "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload": None if revisit else payload,
               "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
               "payload_digest": digest if revisit else actual}


def read_packages(packages: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per WARC record of the ZIP packages whose paths are in ``package``.

    Returns ``package`` and the fields of :func:`warc_records`, ``payload``
    only if asked for. Records are read in ranges by as many tasks as it takes.
    """
    ranges = materialize(packages.select("package").mapInArrow(*over_rows(
        lambda rows: _ranges(rows, range_bytes), "package string, start long, bytes long")), "ranges")
    # The rows that name ranges are tiny, so Spark would give them all to one task; here every core has some to read.
    count = ranges.count()
    tasks = max(1, -(-count // TASK_RANGES), min(count, packages.sparkSession.sparkContext.defaultParallelism))

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            system, path = _opened(row["package"])
            with system.open_input_file(path) as source:
                source.seek(row["start"])
                for record in warc_records(io.BufferedReader(_Part(source, row["bytes"]), 1 << 20)):
                    yield {"package": row["package"]} | record

    fields = "package string, record_type string, record_id string, url string, refers_to string, payload_bytes long, payload_digest string"
    return ranges.repartition(tasks, "package", "start").mapInArrow(*over_rows(read, fields + (", payload binary" if payloads else "")))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``pages`` as its WARC record gives it back: the payload's size and digest, and what it refers to."""
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    packages = write_packages(refer_to_copies(pages), f"{fresh_work_dir(spark, 'archives')}/packages")
    kind = pages.schema["page_id"].dataType

    def page(urn: str) -> Column:
        return F.substring(urn, len("urn:page:") + 1, 1 << 30).try_cast(kind)

    return read_packages(packages, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url")
