"""Web archives: WARC records of pages in ZIP packages, and a reader that needs no extraction.

A package holds its members stored, not compressed: gzipped records below ``archive/`` and, below ``indexes/``,
CDXJ lines with the place of each.  The reader finds members through the ZIP directory, ZIP64 included, and
reads ranges of records in parallel.  It takes packages of other writers too: any number of members, any
record ids and types.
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
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit.session import ship_package
from glyphkit.sources.files import filesystem

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RESPONSE, REVISIT = "response", "revisit"
#: Payloads from this size on are stored once; pages with the same payload refer to it.
SHARED_BYTES = 1000
#: About how many bytes of records one task reads at a time.
RANGE_BYTES = 8_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """Where the bytes of a stored member lie in the package."""

    offset: int
    size: int


def stored_members(file) -> dict[str, Member]:
    """The stored members of a ZIP package, from its central directory.  ``file`` needs ``seek``, ``read`` and
    ``size()``; only the directory and the members' headers are read."""
    def at(offset: int, n: int) -> bytes:
        file.seek(offset)
        return file.read(n)

    size = file.size()
    tail_at = max(size - 22 - 0xFFFF, 0)
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = at(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        count, length, start = struct.unpack("<QQQ", at(struct.unpack("<Q", locator[8:16])[0], 56)[32:56])
    directory, members, p = at(start, length), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[p + 10:p + 12])
        packed, full, names, extras, comments = struct.unpack("<IIHHH", directory[p + 20:p + 34])
        header, = struct.unpack("<I", directory[p + 42:p + 46])
        name = directory[p + 46:p + 46 + names].decode("utf-8")
        packed, header = _long_sizes(directory[p + 46 + names:p + 46 + names + extras], full, packed, header)
        if method == zipfile.ZIP_STORED:
            local = at(header, 30)
            members[name] = Member(header + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        elif name.startswith("archive/"):
            raise ValueError(f"{name} is compressed and can't be read in ranges")
        p += 46 + names + extras + comments
    return members


def _long_sizes(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header offset, from the ZIP64 field where the short ones are all ones."""
    p = 0
    while p + 4 <= len(extra):
        kind, n = struct.unpack("<HH", extra[p:p + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{n // 8}Q", extra[p + 4:p + 4 + n // 8 * 8]))
            if full == 0xFFFFFFFF:
                next(values)
            packed = next(values) if packed == 0xFFFFFFFF else packed
            header = next(values) if header == 0xFFFFFFFF else header
        p += 4 + n
    return packed, header


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    """A gzipped WARC record of an HTTP response.  A revisit has the response's header, length included,
    but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": REVISIT if revisit else RESPONSE, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": captured, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]", errors="replace")
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(record_id: str | None) -> int | None:
    """The page that a record of ``write_archives`` holds; None for ids of other writers."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _sha1(digest: str | None) -> str | None:
    """A labelled digest, in base 32 or hexadecimal, as bare hexadecimal; None for other algorithms."""
    kind, _, code = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return code.lower() if len(code) == 40 else base64.b32decode(code.upper()).hex()


def decode_record(data: bytes) -> tuple[dict, bytes]:
    """What the record says of the page, and the payload it holds: the body of an HTTP message, else the whole
    block.  Revisits hold none; their length and digest are those that the record states, null if it doesn't."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, payload = {}, rest[:int(fields["content-length"])]
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(top)
    kind, digest, size = fields["warc-type"], _sha1(fields.get("warc-payload-digest")), len(payload)
    if kind == REVISIT:
        stated = http.get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
    else:
        found = hashlib.sha1(payload).hexdigest()
        # Writers differ in whether they digest a chunked body before or after joining its chunks.
        if digest not in (None, found) and "transfer-encoding" not in http:
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have its digest")
        digest = found
    return {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": _page(fields.get("warc-refers-to")),
            "record_id": fields["warc-record-id"], "refers_to_id": fields.get("warc-refers-to")}, payload


def unpacked(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The gzip members of data that comes in chunks.  Small chunks are best: what follows a member is copied."""
    unpacker, parts = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the last record is cut off")


def _index_line(url: str | None, captured: str, digest: str, offset: int, length: int) -> str:
    """A CDXJ line: the url with its host's labels reversed, the time in digits, and the record's place."""
    host, _, path = (url or "").partition("://")[2].partition("/")
    key = quote(f"{','.join(reversed(host.lower().split('.')))})/{path.lower()}", safe="%/:=&?~+!$,;'@()*[]", errors="replace")
    place = {"url": url, "digest": f"sha1:{digest}", "length": str(length), "offset": str(offset), "filename": RECORDS.removeprefix("archive/")}
    return f"{key} {re.sub('[^0-9]', '', captured)[:14]} {json.dumps(place)}\n"


def _packed(folder: str, captured: str, most_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        storage, base = filesystem(folder)
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with storage.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < most_bytes:
                        page_id, url, payload, digest, refers_to = row
                        record = encode_record(page_id, url, payload, digest, refers_to, captured)
                        member.write(record)
                        index.append(_index_line(url, captured, digest, at, len(record)))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(sorted(index)))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([at], pa.int64())], ["path", "record_bytes"])

    return run


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", most_bytes: int = 1 << 30) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to packages below the new
    ``folder`` on shared storage.  Returns ``(path, record_bytes)`` of the packages.

    Of pages with the same payload of at least ``SHARED_BYTES`` bytes, that with the largest id holds it and
    the others are revisits of it; rows that repeat that id hold it as well.  Null html is an empty payload,
    null ids give way to others.  The list of packages is written last: a package that a lost task left
    behind is not in it.
    """
    spark = pages.sparkSession
    ship_package(spark)
    storage, base = filesystem(f"{folder}/packages")
    storage.create_dir(base, recursive=True)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(html, "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("holder"), F.count("digest").alias("n")).where("n > 1").drop("n")
    placed = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    placed.mapInArrow(_packed(f"{folder}/packages", captured, most_bytes), "path string, record_bytes long") \
        .write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def _starts(file, members: dict[str, Member]) -> dict[str, list[int]]:
    """Where records begin in each member, as far as CDXJ indexes say."""
    found: dict[str, list[int]] = {}
    for name, place in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            file.seek(place.offset)
            data = file.read(place.size)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
                _, _, entry = line.split(b" ", 2) if line.count(b" ") > 1 else (b"", b"", b"")
                if entry.startswith(b"{") and not line.startswith(b"!"):
                    record = json.loads(entry)
                    found.setdefault(f"archive/{record['filename']}", []).append(int(record["offset"]))
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole records of at least ``RANGE_BYTES`` that together cover all members below ``archive/``.
    The indexes only tell where to cut, so records that they don't list are read as well."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            storage, local = filesystem(path)
            found: list[tuple[int, int]] = []
            with storage.open_input_file(local) as file:
                members = stored_members(file)
                starts = _starts(file, members)
                for name, (offset, size) in members.items():
                    if name.startswith("archive/") and size:
                        cuts = [0]
                        for at in sorted(starts.get(name, [])):
                            if at - cuts[-1] >= RANGE_BYTES:
                                cuts.append(at)
                        found += [(offset + at, end - at) for at, end in zip(cuts, [*cuts[1:], size], strict=True)]
            if found:
                offsets, lengths = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                                 ["path", "offset", "length"])


_RECORD = (("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
           ("record_type", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string()), ("refers_to_id", pa.string()))
_RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, " \
                 "record_id string, refers_to_id string"


def _chunks(file, offset: int, length: int, block: int = 1 << 20, step: int = 1 << 14) -> Iterator[memoryview]:
    file.seek(offset)
    for at in range(0, length, block):
        data = memoryview(file.read(min(block, length - at)))
        yield from (data[k:k + step] for k in range(0, len(data), step))


def _read(with_payload: bool):
    names = [name for name, _ in _RECORD] + ["payload"] * with_payload

    def batch_of(rows: list[dict], payloads: list[bytes | None]) -> pa.RecordBatch:
        columns = [pa.array([r[name] for r in rows], kind) for name, kind in _RECORD]
        return pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())] if with_payload else columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                storage, local = filesystem(path)
                rows, payloads, held = [], [], 0
                with storage.open_input_file(local) as file:
                    for record in unpacked(_chunks(file, offset, length)):
                        row, payload = decode_record(record)
                        rows.append(row)
                        payloads.append(payload if with_payload and row["record_type"] != REVISIT else None)
                        held += len(payloads[-1] or b"") + 1000
                        if held >= RANGE_BYTES:
                            yield batch_of(rows, payloads)
                            rows, payloads, held = [], [], 0
                if rows:
                    yield batch_of(rows, payloads)

    return run


def read_archives(spark: SparkSession, packages: DataFrame, with_payload: bool = False) -> DataFrame:
    """A row for every record of ``packages`` (``path``): ``page_id, url, payload_bytes, payload_digest,
    record_type, refers_to, record_id, refers_to_id``, and on request the ``payload`` of all but revisits.
    Length and digest are those of the full payload for revisits too.  ``page_id`` and ``refers_to`` are null
    for records of other writers, whose own ids are in the last two columns.  Ranges of records are spread over
    all tasks, so one large package is read by many; a member that no index lists is read by one, in steps."""
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.select("path").repartition(tasks).mapInArrow(_ranges, "path string, offset long, length long")
    schema = _RECORD_SCHEMA + ", payload binary" * with_payload
    return ranges.repartition(tasks).mapInArrow(_read(with_payload), schema)
