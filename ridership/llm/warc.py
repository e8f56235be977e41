"""Web archives: pages written as WARC records, and a reader that splits the files.

Each record is a gzip member of its own. A reading task gets a byte range. It looks for the gzip
magic from the range's start, takes the first place where decompression gives a WARC header, and
from there follows the members one after another. It owns the records that start inside its
range, also where they end beyond it, so every record is read once however the files are cut.

A payload of at least ``REVISIT_BYTES`` that several pages share is stored once, with the page of
the largest id; the others are revisit records that refer to it. A revisit keeps the HTTP header,
whose Content-Length and the record's digest describe the full payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.batches import stored
from ridership.llm.shared_files import create, new_folder, open_file, task_file

REVISIT_BYTES = 1000
#: A file is closed once it has so many bytes, and read in ranges of this size.
FILE_BYTES, RANGE_BYTES = 256 << 20, 16 << 20
READ_BYTES = 1 << 18
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages carry no fetch time, so their records have this one.
DATE = "1970-01-01T00:00:00Z"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    """The page id in a record's name; null where it has none."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def to_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, revisits: bool, original: int | None) -> bytes:
    """One gzip member with the page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisits:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_name(original)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of ``pages`` and returns the archive files (path, bytes, records).

    A null html is an empty payload; a null page_id or url is left blank. Rows repeated with the
    largest id of a shared payload are all responses.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    shared = rows.filter(large).groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    shared = shared.filter("pages > 1 and original is not null").select(F.col("sha1").alias("shared_sha1"), "original")
    rows = rows.join(shared, large & (F.col("sha1") == F.col("shared_sha1")), "left").drop("shared_sha1")
    rows = rows.withColumn("revisits", F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            for page_id, url, payload, sha1, original, revisits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, size, records = task_file(folder, len(done), ".warc.gz"), 0, 0
                    out = create(path)
                record = to_record(page_id, url, payload, sha1, revisits, original)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    done.append((path, size, records))
                    out = None
        if out is not None:
            out.close()
            done.append((path, size, records))
        yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], names=["path", "bytes", "records"])

    return stored(rows.mapInArrow(write, "path string, bytes long, records long"), "archives")


class _Window:
    """Bytes of a file from a moving place on."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        read = self.file.read(READ_BYTES)
        self.data += read
        return bool(read)

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]

    def member(self, most: int | None = None) -> bytes | None:
        """The member that begins here, decompressed, after which the window stands behind it.
        With ``most``, only its first bytes, and the window stays. None if it isn't gzip."""
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not unpacker.eof:
                if used == len(self.data) and not self.more():
                    return None
                chunk = self.data[used:]
                used = len(self.data)
                parts.append(unpacker.decompress(chunk, most or 0))
                if most:
                    return parts[0]
                if not unpacker.eof:  # drop what is decompressed, so memory holds one record only
                    self.skip(used)
                    used = 0
        except zlib.error:
            return None
        self.skip(used - len(unpacker.unused_data))
        return b"".join(parts)


def records_in(path: str, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of the records that start in a byte range of a file."""
    with open_file(path) as file:
        window = _Window(file, start)
        while True:  # to the first true record
            place = window.data.find(MAGIC)
            if place < 0:
                window.skip(max(0, len(window.data) - 2))
                if window.at >= end or not window.more():
                    return
                continue
            window.skip(place)
            if window.at >= end:
                return
            if len(window.data) < 1024:
                window.more()
            if (window.member(most=5) or b"").startswith(b"WARC/"):
                break
            window.skip(1)
        while window.at < end and (len(window.data) or window.more()):
            content = window.member()
            if content is None:
                raise ValueError(f"damaged record in {path} before byte {window.at}")
            head, _, block = content.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
            yield fields, block[: int(fields["Content-Length"])]


def read_archives(files: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The response and revisit records of archive files (path, bytes), one row each: page_id,
    url, record_type, payload (null for revisits), payload_bytes, payload_digest (hexadecimal
    SHA-1, computed for responses), refers_to. Records of other types are passed over."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.filter("bytes > 0").select("path", starts.alias("start"))
    number = ranges.count()
    names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

    def rows(path: str, start: int) -> Iterator[tuple]:
        for fields, block in records_in(path, start, start + range_bytes):
            if fields.get("WARC-Type") not in ("response", "revisit"):
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            page, url = page_of(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI")
            if fields["WARC-Type"] == "response":
                sha1 = hashlib.sha1(payload).hexdigest()
                yield page, url, "response", payload if with_payload else None, len(payload), sha1, None
            else:
                size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                yield page, url, "revisit", None, int(size[1]) if size else None, sha1, page_of(fields.get("WARC-Refers-To"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for row in rows(path, start):
                    held.append(row)
                    size += 200 + len(row[3] or b"")
                    if size > 8 << 20:
                        yield _batch(held, names, kinds)
                        held, size = [], 0
        yield _batch(held, names, kinds)

    schema = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    return ranges.repartition(max(1, number)).mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives and returns what the reader finds in them."""
    files = write_pages(pages, new_folder(pages.sparkSession, "warc"))
    return read_archives(files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
