"""Web archives inside ZIP packages: writing them, and reading records in place.

A package stores WARC files of separately compressed records and an index
of where each record lies, one CDXJ line each.  Nothing is extracted to read it: the
ZIP directory at the end of the file (in its ZIP64 form where sizes ask
for it) locates the stored members, the index locates the records, and
each record is one range read.  Files are reached through ``pyarrow.fs``,
so packages may lie in any store it supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import broadcast_if_small
from biblioflow.llm.common import fresh_folder, stored
from biblioflow.sources.tables import read_table

ARCHIVES, ARCHIVE, INDEX = "archive/", "data.warc.gz", "indexes/index.cdxj"
#: Index members of packages, by whatever tool wrote them.
INDEXES = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
#: A package is closed after this many stored bytes.
PACKAGE_BYTES = 64_000_000
#: Payload bytes in one batch of read records.
BATCH_BYTES = 16_000_000
#: Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the usual form in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record, dated now; a revisit keeps the HTTP head and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    target = "".join(char for char in url or "" if char not in "\r\n")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    packer = zlib.compressobj(wbits=31)
    text = "\r\n".join(fields).encode("utf-8", "surrogatepass")
    return packer.compress(text + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Page, type, target, payload and digest of one compressed record; a response's digest is checked.

    Records of other tools name no page, so their ``page_id`` is None.
    """
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(re.split(": *", line, maxsplit=1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    response = fields["WARC-Type"] == "response"
    kind, _, digest = fields.get("WARC-Payload-Digest", "").rpartition(":")
    if response and kind == "sha1" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page_of(name: str) -> int | None:
        urn = fields.get(name, "").strip("<>")
        return int(urn.removeprefix(PAGE_URN)) if urn.startswith(PAGE_URN) else None

    return {
        "page_id": page_of("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of("WARC-Refers-To"),
        "payload_bytes": len(payload) if response else int(declared[1]) if declared else None,
        "payload_digest": digest or None,
        "payload": payload if response else None,
    }


@dataclass(frozen=True)
class Member:
    """Where the bytes of a member lie in its package."""

    start: int
    size: int
    stored: bool


def package_members(file: pa.NativeFile) -> dict[str, Member]:
    """Members by name, from the directory at the end of a ZIP file."""
    length = file.size()
    tail_at = max(0, length - 65_557 - 20)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (large,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, start = struct.unpack("<QQQ", file.read_at(56, large)[32:56])
    directory, at, members = file.read_at(size, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, held = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + held :]
        own_name, own_extra = struct.unpack("<HH", file.read_at(30, header)[26:30])
        members[name] = Member(header + 30 + own_name + own_extra, packed, method == 0)
        at += 46 + name_size + extra_size + note_size
    return members


def indexed_places(file: pa.NativeFile, members: dict[str, Member]) -> list[tuple[str, int, int]]:
    """Archive, offset and length of every record that the package's indexes list, in archive order."""
    places = set()
    for name, member in members.items():
        if INDEXES.fullmatch(name):
            if not member.stored:
                raise ValueError(f"{name} must be stored, not compressed")
            lines = file.read_at(member.size, member.start)
            for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).decode().split("\n"):
                if line.strip() and not line.startswith("!"):  # the latter describe the index itself
                    entry = json.loads(line.split(" ", 2)[2])
                    places.add((ARCHIVES + entry["filename"], int(entry["offset"]), int(entry["length"])))
    return sorted(places)


def package_records(file: pa.NativeFile) -> Iterator[dict]:
    """Every indexed record of a package in archive order, read by ranges."""
    members = package_members(file)
    for name, own in groupby(indexed_places(file, members), key=lambda place: place[0]):
        archive, places = members[name], [place[1:] for place in own]
        if not archive.stored:
            raise ValueError(f"{name} must be stored, not compressed")
        first = 0
        while first < len(places):
            last, begin = first, places[first][0]
            while last + 1 < len(places) and sum(places[last + 1]) - begin <= RANGE_BYTES:
                last += 1
            data = file.read_at(sum(places[last]) - begin, archive.start + begin)
            for offset, size in places[first : last + 1]:
                yield parse_record(data[offset - begin : offset - begin + size])
            first = last + 1


def index_line(url: str | None, offset: int, length: int) -> str:
    """A CDXJ line: the address with its host reversed, the time, and where the record lies."""
    host, slash, path = re.sub("^[^:/]*://", "", url or "").partition("/")
    key = re.sub(r"[\s!]", "", ",".join(reversed(host.lower().split("."))) + ")" + slash + path)
    place = {"url": url or "", "offset": str(offset), "length": str(length), "filename": ARCHIVE}
    return f"{key} {datetime.now(UTC):%Y%m%d%H%M%S} {json.dumps(place)}\n"


class PackageWriter:
    """Writes one package record by record; it appears under its name only when closed."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.file = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVES + ARCHIVE, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, url: str | None, record: bytes) -> None:
        self.archive.write(record)
        self.index.append(index_line(url, self.size, len(record)))
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) as packages below ``folder``.

    Returns ``path`` and ``n_records`` of each package, as a stored table:
    a task that is repeated writes new files and only those are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, writer = [], None
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html", "refers_to"))):
                writer = writer or PackageWriter(folder)
                writer.add(row[1], warc_record(row[0], row[1], (row[2] or "").encode("utf-8", "surrogatepass"), row[3]))
                if writer.size >= PACKAGE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        paths, counts = zip(*done) if done else ((), ())
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "n_records"])

    rows = pages.select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "path string, n_records long"), "packages")


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named by ``path``: one row each, ``payload`` null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    held, size = [], 0
                    for record in package_records(file):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=RECORD_SCHEMA)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=RECORD_SCHEMA)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # One task a package: a number keeps Spark from merging the few short paths into one task.
    return packages.select("path").repartition(max(1, packages.count()), "path").mapInArrow(read, schema)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest page id of equal html of at least ``least_bytes``, null for that page itself.

    Null html counts as empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha2(payload, 256).alias("content"), F.length(payload).alias("size"))
    known = known.where(F.col("size") >= least_bytes)
    kept = known.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(kept, "content").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(broadcast_if_small(stored(revisits, "revisits")), "page_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    records = read_packages(write_packages(pages, fresh_folder(spark, "warc")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
