"""Web archives (WARC): pages written with repeats stored once, and a reader that salvages damaged files.

**Writing.**  Each page becomes one record, compressed as a gzip member of its
own.  Of pages with equal payloads the one with the smallest id is a
``response``; the others are ``revisit`` records that refer to it and hold only
the HTTP header.  Tasks write their own files in the shared folder and return
their names, so what a lost or repeated task left behind is never read.

**Reading.**  Files are cut into ranges of bytes that tasks share, so a range may
begin inside a record.  That is treated like damage: whenever the bytes at a
place fail a check (decompression and its checksum, the version line, the
length, a digest), the reader searches for the next gzip member or version line
whose record passes all checks, goes on from there, and logs the bytes between
as a gap with the reason.  Afterwards the ranges of each file are stitched: what
a range skipped because the record of an earlier range reached into it is no
gap, and what looked like a record inside another one's payload is dropped.

A null payload counts as empty.  Rows that repeat the smallest id of equal
payloads are all responses.  A page without an id gives a record without one, and
a response only where none of the equal payloads has an id.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.corpus import open_folder
from ledgerlens.session import materialize, new_output_dir

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 64 << 20
MOST_TASKS = 20_000
READ_BYTES = 1 << 20
MOST_HEADER_BYTES = 1 << 20
ID_PREFIX = "urn:page:"
GZIP_MEMBER = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
RECORD_START = re.compile(re.escape(GZIP_MEMBER) + b"|" + re.escape(VERSION_LINE))
HEADER_END = b"\r\n\r\n"

FOUND = (
    "path string, range bigint, begin bigint, end bigint, problem string, record_type string, record_id string, "
    "refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary"
)


def sha1_label(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(fields: dict[str, str | None], block: bytes) -> bytes:
    """One uncompressed record; fields without a value are left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + HEADER_END + block + HEADER_END


def page_record(
    page_id: str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str
) -> bytes:
    """The record of a page: a response with its payload, or a revisit when it refers to another page."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = header if refers_to is not None else header + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(page_id or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[^!-~]", lambda c: quote(c[0], errors="replace"), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_label(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID_PREFIX}{quote(refers_to, safe='')}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    return record_bytes(fields, block)


def with_first_of_equals(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """(id, url, payload, size, digest, refers_to) of each page, where only ids and digests are grouped."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    described = pages.select(
        F.col(id_col).alias("id"), F.col("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"),
    )
    # Stored first: its size is then known before the payloads would be shuffled for the join.
    repeated = materialize(
        described.filter(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1 AND first IS NOT NULL").select("digest", "first"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return described.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size", "digest",
        refers_to.cast("string").alias("refers_to"),
    )


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    payload_col: str = "html",
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each page and return the files: (path, size, n_records).

    Payloads of fewer than ``least_bytes`` are all stored as responses.  A file
    is closed once it has ``archive_bytes``.  ``folder`` defaults to a new one in
    the shared folder.
    """
    folder = folder or new_output_dir(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name, out, n = "", None, 0

        def closed() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{name}"], "size": [size], "n_records": [n]},
                pa.schema([("path", pa.string()), ("size", pa.int64()), ("n_records", pa.int64())]),
            )

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, size, digest, refers_to = (column[row].as_py() for column in batch.columns)
                if out is None:
                    name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                label = base64.b32encode(bytes.fromhex(digest)).decode()
                record = page_record(page_id, url, payload or b"", size, label, refers_to, date)
                member = zlib.compressobj(wbits=31)
                out.write(member.compress(record) + member.flush())
                n += 1
                if out.tell() >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    described = with_first_of_equals(pages, id_col, payload_col, least_bytes)
    return materialize(described.mapInArrow(write, "path string, size bigint, n_records bigint"), "archive-files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of all files under ``folder``, whose content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("size"))


class Damaged(Exception):
    """Why the bytes at a place are not a whole record."""


@dataclass
class ByteReader:
    """Reads a file at any place, through one remembered block."""

    file: pa.NativeFile
    begin: int = 0
    block: bytes = b""

    def read(self, at: int, size: int) -> bytes:
        """``size`` bytes, or fewer at the file's end."""
        first = at - self.begin
        if first < 0 or first + size > len(self.block):
            self.begin, first = at, 0
            self.block = self.file.read_at(max(size, READ_BYTES), at)
        return self.block[first : first + size]

    def next_start(self, at: int, end: int) -> int:
        """The first place from ``at`` on where a record may begin, or ``end``."""
        while at < end:
            data = self.read(at, READ_BYTES)
            found = RECORD_START.search(data)
            if found:
                return min(at + found.start(), end)
            if len(data) < len(VERSION_LINE):
                break
            at += len(data) - len(VERSION_LINE) + 1
        return end


def read_header(data: bytes) -> tuple[dict[str, str], int]:
    """Field values by lower-case name, and where the block begins."""
    stop = data.find(HEADER_END)
    if not data.startswith(VERSION_LINE):
        raise Damaged("no version line")
    if stop < 0:
        raise Damaged("header without end")
    pairs = (line.partition(":") for line in data[:stop].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, stop + len(HEADER_END)


def block_size(fields: dict[str, str]) -> int:
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        raise Damaged("no length")
    return int(size)


def read_member(source: ByteReader, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record in the gzip member at ``at``: its fields, its block, and where the member ends."""
    inflate, parts, place = zlib.decompressobj(31), [], at
    while not inflate.eof:
        piece = source.read(place, 1 << 16)
        if not piece:
            raise Damaged("cut off")
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error as error:
            raise Damaged("bad compression") from error
        if not VERSION_LINE.startswith(parts[0][: len(VERSION_LINE)]):
            raise Damaged("no version line")
        place += len(piece)
    data = b"".join(parts)
    fields, begin = read_header(data)
    if data[begin + block_size(fields) :] != HEADER_END:
        raise Damaged("wrong length")
    return fields, data[begin : -len(HEADER_END)], place - len(inflate.unused_data)


def read_plain(source: ByteReader, at: int) -> tuple[dict[str, str], bytes, int]:
    """The uncompressed record at ``at``: its fields, its block, and where it ends."""
    head = source.read(at, 1 << 14)
    if HEADER_END not in head:
        head = source.read(at, MOST_HEADER_BYTES)
    fields, begin = read_header(head)
    size = block_size(fields)
    # Look at the end first: a damaged length must not make us load what follows.
    if source.file.read_at(len(HEADER_END), at + begin + size) != HEADER_END:
        raise Damaged("wrong length")
    return fields, source.read(at + begin, size), at + begin + size + len(HEADER_END)


def page_of(record_id: str | None) -> str | None:
    """The page id in a record id; other ids stay as they are."""
    if record_id is None:
        return None
    return unquote(record_id.strip("<>").removeprefix(ID_PREFIX)) or None


def checked_record(fields: dict[str, str], block: bytes, keep_payload: bool) -> dict[str, object]:
    """What a record says about its payload, once its digests agree with its bytes."""
    header, body = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        header, _, body = block.partition(HEADER_END)
    kind, digest = fields.get("warc-type"), sha1_label(body)
    said = {name: fields.get(f"warc-{name}-digest", "").partition("sha1:")[2] for name in ("block", "payload")}
    if said["block"] and said["block"] != sha1_label(block):
        raise Damaged("wrong block digest")
    size = len(body)
    if kind == "revisit":
        stated = re.search(rb"(?i)^content-length:\s*([0-9]{1,18})\s*$", header.replace(b"\r", b""), re.M)
        size, digest, body = int(stated[1]) if stated else None, said["payload"] or None, None
    elif said["payload"] and said["payload"] != digest:
        raise Damaged("wrong payload digest")
    return {
        "record_type": kind, "record_id": page_of(fields.get("warc-record-id")),
        "refers_to": page_of(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "payload": body if keep_payload else None,
    }


def salvage(source: ByteReader, begin: int, end: int, keep_payload: bool) -> Iterator[dict[str, object]]:
    """All whole records that start from ``begin`` to before ``end``, and the gaps between them."""
    place, problem, lost_from = begin, "", begin
    while place < end:
        try:
            read = read_member if source.read(place, len(GZIP_MEMBER)) == GZIP_MEMBER else read_plain
            fields, block, stop = read(source, place)
            record = checked_record(fields, block, keep_payload)
        except Damaged as error:
            problem = problem or str(error)
            place = source.next_start(place + 1, end)
            continue
        if place > lost_from:
            yield {"begin": lost_from, "end": place, "problem": problem}
        yield {"begin": place, "end": stop} | record
        place, problem, lost_from = stop, "", stop
    if lost_from < end:
        yield {"begin": lost_from, "end": end, "problem": problem}


def scan_archives(files: DataFrame, keep_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records and gaps of ``files`` (path, size), stored before it returns.

    Gaps have a ``problem``; records have none.  Without ``keep_payload`` the
    payloads are only checked and measured.
    """
    spark = files.sparkSession
    ranges = files.filter("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("range")
    )
    n_tasks = min(MOST_TASKS, max(1, ranges.count()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
             for name, kind in (column.split() for column in FOUND.split(", "))]
        )
        for batch in batches:
            for path, size, begin in zip(*(column.to_pylist() for column in batch.columns)):
                system, place = open_folder(path)
                rows, held = [], 0
                with system.open_input_file(place) as file:
                    for row in salvage(ByteReader(file), begin, min(begin + range_bytes, size), keep_payload):
                        rows.append({"path": path, "range": begin} | row)
                        held += len(row.get("payload") or b"")
                        if held > READ_BYTES or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    found = materialize(ranges.repartition(n_tasks).mapInArrow(scan, FOUND), "archive-records")
    # One small row for each range tells how far earlier ranges' records reach.
    reached = found.groupBy("path", "range").agg(F.max(F.when(F.col("problem").isNull(), F.col("end"))).alias("reach"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    opened = materialize(
        reached.select("path", "range", F.coalesce(F.max("reach").over(earlier), F.lit(0)).alias("opened")), "archive-ranges"
    )
    is_gap = F.col("problem").isNotNull()
    begin = F.when(is_gap, F.greatest("begin", "opened")).otherwise(F.col("begin"))
    return (
        found.join(opened, ["path", "range"])
        .filter(F.when(is_gap, F.col("end") > F.col("opened")).otherwise(F.col("begin") >= F.col("opened")))
        .withColumn("begin", begin).drop("range", "opened")
    )


def archive_records(scanned: DataFrame) -> DataFrame:
    """The records of a scan."""
    return scanned.filter("problem IS NULL").drop("problem")


def archive_gaps(scanned: DataFrame) -> DataFrame:
    """The bytes a scan could not use: (path, begin, end, problem).  A gap over several ranges has a row in each."""
    return scanned.filter("problem IS NOT NULL").select("path", "begin", "end", "problem")


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back, and return what each record says of its page."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    records = archive_records(scan_archives(files, keep_payload=False))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )
