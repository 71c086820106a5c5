"""Web archives packaged as ZIP files, written and read in place.

A package is a ZIP file that stores, uncompressed, an archive of WARC records (each in a
gzip member of its own) and an index with the place of every record. The reader finds the
members through the ZIP's central directory, ZIP64 included, takes record places from the
index and reads just those ranges; nothing is extracted.

Pages with equal payloads are written once: the one with the smallest id is a response, and
the others are revisit records that refer to it. A null payload counts as empty. A null id
is above all others and has an empty record id; rows that repeat an id are alike responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.columns import per_key
from playlens.llm.storage import create, open_file, read_range
from playlens.session import ship_package

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of archive after which a task starts a new package; bytes that one range read fetches at most.
PACKAGE_BYTES, RANGE_BYTES = 256 << 20, 4 << 20
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(name: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or without its payload a revisit of record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload; header names are in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


class PackageWriter:
    def __init__(self, folder: str, date: str) -> None:
        self.uri, self.file = create(folder, ".wacz")
        self.date, self.places, self.size = date, [], 0
        self.zip = zipfile.ZipFile(self.file, "w")
        self.archive = self.zip.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)

    def add(self, name: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> None:
        data = gzip.compress(warc_record(name, url, payload, digest, refers_to, self.date), 6, mtime=0)
        self.archive.write(data)
        self.places.append({"url": url, "offset": self.size, "length": len(data)})
        self.size += len(data)

    def close(self) -> str:
        self.archive.close()
        with self.zip.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
            for place in self.places:
                index.write(json.dumps(place).encode() + b"\n")
        self.zip.close()
        self.file.close()
        return self.uri


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file; ``start`` is the offset of its data."""

    name: str
    stored: bool
    start: int
    size: int


def zip_members(file: NativeFile) -> list[Member]:
    """The members of a ZIP file by its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        signature, at = struct.unpack("<4s4xQ", read_range(file, tail_at + end - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, length, offset = struct.unpack("<32xQQQ", read_range(file, at, 56))
    directory, at, members = read_range(file, offset, length), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        wide = _wide_fields(directory[at + 46 + name_size:at + 46 + name_size + extra_size])
        full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
        name_size_there, extra_size_there = struct.unpack("<HH", read_range(file, header + 26, 4))
        members.append(Member(name, method == 0, header + 30 + name_size_there + extra_size_there, packed))
        at += 46 + name_size + extra_size + comment_size
    return members


def _wide_fields(extra: bytes) -> Iterator[int]:
    """The 64-bit values that stand in for fields too small for them."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return iter(())


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page to new packages in ``folder``, and their URIs to its table
    ``packages``. Payloads under ``least_revisit`` bytes are always written in full."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, url, payload, digest, refers_to = (x.as_py() for x in row)
                package = package or PackageWriter(f"{folder}/data", date)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                package.add(name, url, payload, digest, refers_to)
                if package.size > PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.record_batch([pa.array(done, pa.string())], ["uri"])

    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = per_key(rows, ["digest"], F.min("id").alias("first"))
    name = lambda x: F.concat(F.lit(RECORD_ID), F.coalesce(F.col(x).cast("string"), F.lit("")))
    revisit = (F.length("payload") >= least_revisit) & ~F.col("id").eqNullSafe(F.col("first"))
    records = rows.join(first, "digest").select(name("id").alias("name"), "url", "payload", "digest", F.when(revisit, name("first")).alias("refers_to"))
    records.mapInArrow(write, "uri string").write.parquet(f"{folder}/packages")


def locate_records(packages: DataFrame) -> DataFrame:
    """``(package, url, offset, length)`` of every record in the packages whose URIs are in
    column ``uri``; offsets count from the start of the package. Filter it to read a part."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                with open_file(uri) as file:
                    members = {m.name: m for m in zip_members(file)}
                    archive, index = members[ARCHIVE], members[INDEX]
                    if not (archive.stored and index.stored):
                        raise ValueError(f"{uri}: its members are compressed, so ranges of them can't be read")
                    places = [json.loads(line) for line in read_range(file, index.start, index.size).splitlines()]
                yield pa.record_batch([pa.array([uri] * len(places)), pa.array([p["url"] for p in places], pa.string()),
                                       pa.array([archive.start + p["offset"] for p in places], pa.int64()),
                                       pa.array([p["length"] for p in places], pa.int64())], ["package", "url", "offset", "length"])

    ship_package(packages.sparkSession)
    return packages.select("uri").mapInArrow(locate, "package string, url string, offset long, length long")


def read_records(located: DataFrame) -> DataFrame:
    """The located records: ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest``, ``payload_bytes`` and ``payload``, which is null for revisits.

    Neighbouring records are fetched together. A payload that doesn't match its digest is
    an error.
    """
    schema = pa.schema([(x, pa.string()) for x in ("record_id", "record_type", "refers_to", "url", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parse(data: bytes) -> tuple:
        warc, http, payload = parse_record(data)
        digest, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"{warc['warc-record-id']}: the payload doesn't match its digest")
        size = int(http["content-length"]) if revisit else len(payload)
        return (warc["warc-record-id"].strip("<>"), warc["warc-type"], warc.get("warc-refers-to", "").strip("<>") or None,
                warc["warc-target-uri"], digest, size, None if revisit else payload)

    def ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
        run: list[tuple[str, int, int]] = []
        for place in places:
            if run and (place[0] != run[-1][0] or place[1] != run[-1][1] + run[-1][2] or place[1] + place[2] - run[0][1] > RANGE_BYTES):
                yield run
                run = []
            run.append(place)
        if run:
            yield run

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            places = list(zip(*(batch[c].to_pylist() for c in ("package", "offset", "length")), strict=True))
            for run in ranges(places):
                if run[0][0] != uri:
                    uri, file = run[0][0], open_file(run[0][0])
                begin = run[0][1]
                data = read_range(file, begin, run[-1][1] + run[-1][2] - begin)
                rows = [parse(zlib.decompress(data[at - begin:at - begin + size], 31)) for _, at, size in run]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    ship_package(located.sparkSession)
    columns = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
    return located.select("package", "offset", "length").mapInArrow(read, columns)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """All records of :func:`write_packages`."""
    packages = spark.read.parquet(f"{folder}/packages")
    return read_records(locate_records(packages.repartition(max(1, packages.count()))))
