"""Web pages as WARC records inside ZIP packages, written and read back in parallel.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, whose
records are gzip members of their own, and ``indexes/index.cdxj``, which says where
each of them lies. A reader needs the ZIP directory, the index and then only the byte
ranges of the records; nothing is unpacked to disk. ZIP64 packages read the same way.

Of pages with equal payloads of ``REVISIT_BYTES`` or more, one record holds the payload
and the others refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.sources.workspace import run_dir

REVISIT_BYTES = 1000
PACKAGE_BYTES = 256 << 20  # a package is closed once its records take this much
RANGE_BYTES = 16 << 20  # records are read in ranges of about this size
SALTS = 32  # parts into which the pages of one payload are dealt while they look up its holder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


# ---------------------------------------------------------------- ZIP directories


def stored_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Where the uncompressed members of a ZIP file lie: name to (first byte, length).

    ``read(start, length)`` returns a range of the file. Compressed members are left
    out, as no part of them can be read on its own.
    """
    tail_start = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # the comment may hold the signature too
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    directory_size, directory_start = struct.unpack("<2L", tail[end + 12 : end + 20])
    locator = read(tail_start + end - 20, 20) if tail_start + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        record = read(int.from_bytes(locator[8:16], "little"), 56)
        directory_size, directory_start = struct.unpack("<2Q", record[40:56])

    directory, found, at = read(directory_start, directory_size), {}, 0
    while at < len(directory):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack("<2H", directory[at + 8 : at + 12])
        packed, length, name_size, extra_size, comment_size = struct.unpack("<2L3H", directory[at + 20 : at + 34])
        header = int.from_bytes(directory[at + 42 : at + 46], "little")
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        length, packed, header = _wide_sizes(extra, [length, packed, header])
        if method == 0:
            local = read(header, 30)
            found[name] = (header + 30 + sum(struct.unpack("<2H", local[26:30])), length)
        at += 46 + name_size + extra_size + comment_size
    return found


def _wide_sizes(extra: bytes, sizes: list[int]) -> list[int]:
    """Replaces the sizes that don't fit 32 bits by those of the ZIP64 field."""
    while len(extra) >= 4:
        kind, length = struct.unpack("<2H", extra[:4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
            return [next(wide) if s == 0xFFFFFFFF else s for s in sizes]
        extra = extra[4 + length :]
    return sizes


def _opened(path: str) -> pa.NativeFile:
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _reader(file: pa.NativeFile) -> Callable[[int, int], bytes]:
    return lambda start, length: file.read_at(length, start)


# ---------------------------------------------------------------- writing


def _record(page_id, url, html, n_bytes, digest, holder, date: str) -> bytes:
    """One WARC record; without ``html`` it is a revisit of the page ``holder``."""
    payload = html or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if holder is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=PRINTABLE)}")
    if holder is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{holder}>")
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def _packages(rows: Iterator[dict], root: str, date: str, package_bytes: int) -> Iterator[tuple[str, int]]:
    """Writes the rows of one task; yields each package's path and number of records."""
    filesystem, inner = fs.FileSystem.from_uri(root)
    filesystem.create_dir(inner, recursive=True)
    row = next(rows, None)
    while row is not None:
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with filesystem.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while row is not None and at < package_bytes:
                    packed = gzip.compress(_record(**row, date=date), 6, mtime=0)
                    data.write(packed)
                    index.append(json.dumps({"offset": at, "length": len(packed), "digest": row["digest"]}))
                    at += len(packed)
                    row = next(rows, None)
            package.writestr(INDEX, "".join(f"{date} {line}\n" for line in index))
        yield f"{root}/{name}", len(index)


def write_packages(pages: DataFrame, root: str, revisit_bytes: int = REVISIT_BYTES, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes one record for each row of ``pages`` (``page_id``, ``url``, ``html``) into packages under ``root``.

    Returns a stored listing, ``path`` and ``n_records`` of each package. Only packages
    of finished tasks are listed, so those of lost ones are never read. A null ``html``
    is an empty payload. The holder of a shared payload is the greatest ``page_id``;
    repeated rows of the holder are all stored in full, and so are pages without an id
    if no page of their payload has one.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("n_bytes"), F.sha1(html).alias("digest"))
    holders = (
        keyed.filter(F.col("n_bytes") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .filter("n > 1 AND holder IS NOT NULL")
        .select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    own = F.col("page_id").eqNullSafe(F.col("holder"))
    judged = salted.join(holders, ["digest", "salt"], "left").withColumn("holder", F.when(~own, F.col("holder")))
    records = judged.select("page_id", "url", F.when(F.isnull("holder"), F.col("html")).alias("html"), "n_bytes", "digest", "holder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        for path, n_records in _packages(rows, root, date, package_bytes):
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([n_records], pa.int64())})

    listing = f"{root}/listing"
    records.mapInArrow(write, "path string, n_records long").write.parquet(listing)
    return spark.read.schema("path string, n_records long").parquet(listing)


# ---------------------------------------------------------------- reading

RANGES = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])


def _ranges(path: str, range_bytes: int) -> Iterator[dict]:
    """Byte ranges of whole records, from the index of one package."""
    with _opened(path) as file:
        read = _reader(file)
        members = stored_members(read, file.size())
        data, _ = members[DATA]
        lines = read(*members[INDEX]).decode().splitlines()
    start = end = None
    lengths: list[int] = []
    for entry in (json.loads(line[line.index("{") :]) for line in lines):
        if lengths and (entry["offset"] != end or end - start >= range_bytes):
            yield {"path": path, "start": data + start, "lengths": lengths}
            lengths = []
        start = start if lengths else entry["offset"]
        lengths.append(entry["length"])
        end = entry["offset"] + entry["length"]
    if lengths:
        yield {"path": path, "start": data + start, "lengths": lengths}


def _page_of(urn: str | None) -> int | None:
    number = urn.strip("<>").rpartition(":")[2] if urn else ""
    return int(number) if number else None


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    n_bytes = int(http.decode().rpartition("Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, n_bytes):
        raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


RECORDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}


def read_packages(listing: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all packages in ``listing`` (column ``path``), one row each.

    A revisit has no ``payload``; ``refers_to`` is the page that holds it, while
    ``payload_bytes`` and ``payload_digest`` are those of the full payload. Payloads are
    checked against their digests. Large packages are read by several tasks.
    """
    spark = listing.sparkSession
    n_packages = max(1, listing.count())
    fields = {k: t for k, t in RECORDS.items() if with_payload or k != "payload"}
    schema = pa.schema(list(fields.items()))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for part in _ranges(path, range_bytes):
                    yield pa.RecordBatch.from_pylist([part], RANGES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            with _opened(part["path"]) as file:
                data, at, found, held = memoryview(_reader(file)(part["start"], sum(part["lengths"]))), 0, [], 0
            for length in part["lengths"]:
                record = gzip.decompress(data[at : at + length])
                found.append(_parsed(record))
                at, held = at + length, held + len(record)
                if held > range_bytes or len(found) == 10_000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    ranges = listing.select("path").repartition(n_packages).mapInArrow(plan, "path string, start long, lengths array<long>")
    spread = ranges.repartition(max(n_packages, 2 * spark.sparkContext.defaultParallelism))
    types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return spread.mapInArrow(read, ", ".join(f"{name} {types[kind]}" for name, kind in fields.items()))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives all pages and returns what the archives hold: one row per page, without the payloads."""
    listing = write_packages(pages, run_dir(pages.sparkSession, "web-archives"))
    return read_packages(listing, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
