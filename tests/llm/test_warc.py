from __future__ import annotations

import gzip
import hashlib
import os
import random

from emberline.llm.warc import archived_pages, read_warc, salvage, write_warc
from emberline.sources import load_table


def record(i: int, text: bytes) -> bytes:
    digest = hashlib.sha1(text).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(text)}\r\n\r\n").encode() + text + b"\r\n\r\n"


def test_recovers_records_around_damage():
    """Deliberately corrupted archives."""
    rng = random.Random(3)
    for trial in range(200):
        packed = trial % 2
        parts = [record(i, b"WARC/1.0\r\nnot a record %d " % i * rng.randint(0, 9)) for i in range(8)]
        parts = [gzip.compress(p) if packed else p for p in parts]
        hurt = set(rng.sample(range(8), rng.randint(0, 3)))
        for i in hurt:
            how, p = rng.randrange(3), parts[i]
            cut = rng.randrange(5, len(p) - 5)
            parts[i] = [p[:cut], p[:cut] + b"\x00\xff" + p[cut:], b"\x00" * 30][how]
        data = b"".join(parts)
        found, end = [], 0
        for start, stop, reason, row in salvage(data):
            assert start == end and stop > start
            end = stop
            if reason is None:
                found.append(row["record_id"])
        assert end == len(data)
        whole = [f"<urn:page:{i}>" for i in range(8) if i not in hurt]
        assert whole == [x for x in found if x in whole]
        assert len(found) <= 8


def test_recovers_records_inside_one_member():
    """Deliberately corrupted archives, each compressed as one stream."""
    rng = random.Random(9)
    parts = [record(i, rng.randbytes(3000)) for i in range(60)]
    found = lambda data: [int(r["record_id"][10:-1]) for _, _, reason, r in salvage(data) if reason is None]
    gaps = lambda data: sum(not r for *_, r in salvage(data))
    hurt = list(parts)
    hurt[7] = hurt[7][:900] + b"\0\0" + hurt[7][902:]
    data = gzip.compress(b"".join(hurt))
    assert found(data) == [i for i in range(60) if i != 7] and gaps(data) == 1
    whole = gzip.compress(b"".join(parts))
    cut = whole[:len(whole) // 2]
    assert found(cut) == list(range(len(found(cut)))) and len(found(cut)) >= 28 and gaps(cut) == 1
    stored = gzip.compress(b"".join(parts), 0)
    assert found(stored[:len(stored) // 2]) == list(range(len(found(stored[:len(stored) // 2]))))
    after = found(cut + gzip.compress(record(99, b"next")))
    assert after[:28] == list(range(28)) and after[-1] == 99


def expected(rows):
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    first = {}
    for i, p in payloads.items():
        first[p] = max(first.get(p, i), i)
    out = set()
    for i, p in payloads.items():
        other = first[p] if len(p) >= 1000 and first[p] != i else None
        out.add((i, len(p), hashlib.sha1(p).hexdigest(), "response" if other is None else "revisit", other))
    return out


def test_tables_and_odd_pages(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in load_table(spark, tables, "pages").select("page_id", "url", "html").collect()]
    assert {tuple(r) for r in archived_pages(spark, tables).collect()} == expected(rows)
    made = [(1, None, None), (2, "a b\r\nc", ""), (3, "u", "é" * 500), (4, "u", "é" * 500), (5, "u", "é" * 499), (6, "u", "é" * 499),
            (7, "u", "WARC/1.0\r\n\r\n\0" * 9), (8, "u", "x" * 3_000_000)]
    path = scratch("warc")
    write_warc(spark.createDataFrame([(*r, "d") for r in made], "page_id long, url string, html string, digest string"), path)
    found = read_warc(spark, path).collect()
    assert not any(r.quarantined for r in found)
    number = lambda x: x and int(x[10:-1])
    assert {(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in found} == expected(made)
    assert {number(r.record_id): bytes(r.payload) for r in found if r.payload is not None}[8] == b"x" * 3_000_000


def test_no_pages(spark, scratch):
    path = scratch("warc")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).count() == 0


def test_files_close_by_their_bytes(spark, scratch):
    path, rng = scratch("warc"), random.Random(2)
    pages = [(i, "u", rng.randbytes(5000).hex()) for i in range(60)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, file_bytes=50_000)
    sizes = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")]
    assert len(sizes) >= 6 and max(sizes) < 60_000
    assert read_warc(spark, path).where("quarantined IS NULL").count() == 60
