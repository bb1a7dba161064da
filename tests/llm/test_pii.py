"""All names, addresses and numbers here are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

from emberline.llm.pii import document_personal_data, find_personal_data
from emberline.sources import load_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> str:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_strict_forms_match_plain_expressions(spark):
    rng = random.Random(5)
    pieces = ["a", "é", "😀", "@", ".", ".", "-", " ", "+", "(", ")", "%", "\n", "1", "0", "25", "255", "256", "7",
              "4111111111111111", "4111 1111-1111 1111", "+1 (206) 555-0100", "me@host.example", "10.0.0.1", "x_y"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 8, 30]))) for _ in range(3000)]
    odd = lambda n: ["a" * n, "1" * n, "1." * n, "a@" * n, "+1" + " " * n, "a.b" * n + "@c.d" * n, "1 2-" * n]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "000255.1.1.1", *odd(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert got[i].base == want, text and text[:200]
        assert [got[i][f"n_{k}"] for k in PLAIN] == [want.count(k) for k in PLAIN]
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))
    # Very long texts take time in proportion to their length.
    long = spark.createDataFrame(list(enumerate(odd(100_000))), "doc_id long, text string").repartition(7)
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in find_personal_data(long).collect()}
    assert [counts[i] for i in range(7)] == [(0, 0, 0, 0), (0, 0, 0, 0), (0, 25_000, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0),
                                             (50_000, 0, 0, 0), (0, 0, 0, 0)]


def test_contexts_give_identifiers_away(spark):
    """A phone number without a country code, a mistyped card number and a spelled-out
    address stand where known ones usually stand. Other numbers stay."""
    card = lambda i: next(f"4{i:014d}{c}" for c in range(10) if luhn(f"4{i:014d}{c}"))
    texts = [f"Please call me: +1 206 555 {i:04d} today. Charged to card number {card(i * 7)} once. "
             f"Write to the desk at name{i}@host.example now. The total was {i:08d} and of the {i * 31:09d}" for i in range(40)]
    texts += ["Please call me: 206-555-9999 soon", "Charged to card number 4111111111111112", "the total was 12345678",
              "desk at someone (at) host (dot) example", "order 206-555-9999", "of the 99999999999", "of the +1 206 555 0100"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[40], "x"), (0, texts[0], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    result = find_personal_data(df).collect()
    assert len(result) == len(rows)
    got = {r.doc_id: r for r in result}
    added = {i: set(got[i].spans.split(",")) - set(got[i].base.split(",")) for i in got}
    find = lambda i, kind, part: {f"{kind}:{texts[i].index(part)}:{texts[i].index(part) + len(part)}"}
    assert added[40] == added[None] == find(40, "phone", "206-555-9999")
    assert added[41] == find(41, "card", "4111111111111112")
    assert added[43] == find(43, "email", "someone (at) host (dot) example")
    assert added[44] == find(44, "phone", "206-555-9999")  # known from another text
    assert not any(added[i] for i in [*range(40), 42, 45, 46])


def test_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.doc_id: r for r in document_personal_data(spark, tables).collect()}
    docs = load_table(spark, tables, "documents").collect()
    assert len(got) == len(docs)
    assert all(got[d.doc_id].base_sha256 == hashlib.sha256(plain_spans(d.text).encode()).hexdigest() for d in docs)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
