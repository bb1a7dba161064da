"""Web archives (WARC): writing pages, and reading archives that may be damaged."""

from __future__ import annotations

import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.similar import map_batches
from emberline.llm.storage import checkpoint_folder, saved
from emberline.session import fresh_path
from emberline.sources import load_table

# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
# A file closes after the record that brings it to so many bytes.
FILE_BYTES = 32 << 20

_MEMBER = b"\x1f\x8b\x08"
# A gzip member without content. It separates the records' members, and readers skip it.
_EMPTY_MEMBER = "\x1f\x8b\x08\0\0\0\0\0\0\x03\x03\0\0\0\0\0\0\0\0\0"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("path string, start long, end long, quarantined string, record_id string, record_type string, "
                 "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def write_warc(pages: DataFrame, path: str, date: str | None = None,
               least_revisit_bytes: int = LEAST_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) as compressed
    WARC files in the new folder ``path``.

    Payloads are the pages in UTF-8 (NULL: empty). Of pages with equal payloads of
    at least ``least_revisit_bytes``, the one with the largest id is a response
    and the others are revisits that refer to it. ``date`` is the capture time,
    by default now. Each record is a gzip member of its own, and a file closes after
    the record that brings it to ``file_bytes``. Spark's text writer
    stores the bytes, so the files can lie on any storage it reaches.
    """
    when = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = saved(rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))

    def members(batch: pa.RecordBatch) -> Iterator[bytes]:
        for row in batch.to_pylist():
            payload = row["html"].encode()
            revisit = row["first"] is not None and row["first"] != row["page_id"]
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            block = http if revisit else http + payload
            url = re.sub(r"\s", "%20", row["url"])
            head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
                    f"WARC-Date: {when}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{row['digest']}",
                    "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
            if revisit:
                head += [f"WARC-Refers-To: <urn:page:{row['first']}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            yield packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for member in members(batch):
                held.append(member)
                size += len(member)
                if size >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["file"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["file"])

    rows.join(first, "digest", "left").mapInArrow(files, "file binary").select(
        F.col("file").cast("string").alias("value")).write.option("lineSep", _EMPTY_MEMBER).option(
        "encoding", "ISO-8859-1").option("maxRecordsPerFile", 1).text(path)


def parse_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record at ``data[at:]`` and where it ends. Raises ValueError where the
    version line, the header, the length, the end mark or the payload's digest
    is wrong."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at)
    if body < 0:
        raise ValueError("the header doesn't end")
    fields = {}
    for line in data[at:body].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("a header line has no colon")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no length")
    body += 4
    end = body + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    block, payload, size = data[body:end], None, None
    kind = fields.get("warc-type", "")
    if block.startswith(b"HTTP/"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            payload = None
            length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
            size = int(length[1]) if length else None
    elif kind != "revisit":
        payload, size = block, len(block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if payload is not None and digest and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest.lower():
        raise ValueError("the payload doesn't match its digest")
    return end + 4, {"record_id": fields.get("warc-record-id"), "record_type": kind or None,
                     "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                     "payload_digest": digest, "payload_bytes": size, "payload": payload}


def unpack_member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """Where the gzip member at ``data[at:]`` ends, its content, and what is wrong
    with it. A damaged or cut-off member gives what it unpacks to before that."""
    unpacker, parts, place, view, step = zlib.decompressobj(31), [], at, memoryview(data), 65536
    while not unpacker.eof and place < len(data):
        try:
            parts.append(unpacker.decompress(view[place:place + step]))
        except zlib.error as error:
            if step == 1:
                return place, b"".join(parts), f"damaged member: {error}"
            # A failed call gives nothing: unpack its bytes again, one at a time.
            unpacker, step = zlib.decompressobj(31), 1
            parts = [unpacker.decompress(view[at:place])]
            continue
        place += min(step, len(data) - place)
    return place - len(unpacker.unused_data), b"".join(parts), None if unpacker.eof else "the member is cut off"


def content_records(content: bytes) -> Iterator[tuple[str | None, dict]]:
    """``(reason, record)`` for all of a member's content: its records, and one
    reason for each gap between those that pass all checks."""
    at, reason = 0, None
    while at < len(content):
        try:
            end, record = parse_record(content, at)
        except ValueError as error:
            reason = reason or str(error)
            version = _VERSION.search(content, at + 1)
            at = version.start() if version else len(content)
            continue
        if reason:
            yield reason, {}
            reason = None
        yield None, record
        at = end
    if reason:
        yield reason, {}


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """``(start, end, reason, record)`` for all of an archive file's bytes, in order.

    Records have no reason. After a failed check, the reader looks for the next
    gzip member or version line at which a record passes all checks, and gives the
    bytes in between as one gap, with the reason. Both compressed and plain
    records are understood, also mixed.

    Rows from one member share its place. In its content, the reader goes on at
    the next version line. A damaged member gives the records before the damage;
    those without a payload digest can't be verified and have a reason too.
    """
    at, gap, reason, kept, read_to = 0, None, None, [], 0
    while at < len(data):
        wrong = None
        if data.startswith(_MEMBER, at):
            end, content, wrong = unpack_member(data, at)
            found = list(content_records(content))
            good = any(record for _, record in found)
            if not wrong and found and not good:
                wrong = found[0][0]
        else:
            good = False
            try:
                end, record = parse_record(data, at)
                found = [(None, record)]
            except ValueError as error:
                wrong = str(error)
        if wrong:
            if good:
                if gap is not None:
                    yield from ((gap, at, *row) for row in kept or [(reason, {})])
                unsure = lambda r: r and not (r["payload_digest"] and r["payload"] is not None) and not wrong.endswith("cut off")
                kept = [(f"not verified: {wrong}" if unsure(r) else why, r) for why, r in found]
                if "incorrect" not in wrong and not found[-1][0]:
                    kept.append((wrong, {}))
                gap, read_to = at, end
            elif gap is None:
                gap, reason = at, wrong
            member, version = data.find(_MEMBER, at + 1), _VERSION.search(data, at + 1)
            at = min([x for x in (member, version.start() if version else -1) if x >= 0], default=len(data))
            continue
        if kept and at < read_to and found and all(any(r == k for _, k in kept) for _, r in found):
            # Stored without compression in the damaged member, whose records are known.
            at = end
            continue
        if found and gap is not None:
            yield from ((gap, at, *row) for row in kept or [(reason, {})])
            gap, kept = None, []
        if found or gap is None:
            yield from ((at, end, *row) for row in found)
        at = end
    if gap is not None:
        yield from ((gap, len(data), *row) for row in kept or [(reason, {})])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files in ``path``, and every quarantined gap.

    A gap has only ``path``, ``start``, ``end`` and the reason in ``quarantined``,
    which is NULL for records. Records of a damaged gzip member that no digest
    confirms are given with a reason. A file is read by one task, so files should stay
    well below an executor's memory, as ``write_warc`` keeps them.
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        for i in range(batch.num_rows):
            name, rows = batch.column("path")[i].as_py(), []
            for start, end, reason, record in salvage(batch.column("content")[i].as_py()):
                rows.append({"path": name, "start": start, "end": end, "quarantined": reason, **record})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

    return map_batches(spark.read.format("binaryFile").load(path).select("path", "content"), RECORD_SCHEMA, work)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives on shared storage and list what they hold:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    checkpoint_folder(spark)
    path = fresh_path(spark, "warc")
    write_warc(load_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, path).where("quarantined IS NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
