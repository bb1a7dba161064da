"""Encoding, packing and archives against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberline.llm.packing import fix_dominating, pack_documents, pack_lengths
from emberline.llm.repair import compress, read_token_archive, read_tokens, unfold, write_token_archive
from emberline.llm.tokens import vocabulary_file, word_encoder

PARTS = ["the", "  ", "\n", " \n", "\n ", "   ", "\t", "ΑΣ", "σς", "é", "é", "'s", "'ll", "don't", "12", "3.5", "!!",
         "<|endoftext|>", "\xa0", " ", "\x85", "\x1c", "\U0001F600", "Hello", "İ", "中文", "~", " ~", "\r\n", "a" * 60]


def odd_texts(n: int, seed: int = 3) -> list[str | None]:
    """Made-up texts of odd white space, marks and scripts."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(PARTS + [" "] * 10) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    return [*made, None, "", " ", "  "]


def library_ids(name: str, texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return [np.array(e.ids + [0], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_equals_the_library(name, keeps_space):
    texts = odd_texts(4000)
    found = word_encoder(vocabulary_file(name), keeps_space).encode(texts)
    assert [f + b"\0\0\0\0" for f in found] == [ids.tobytes() for ids in library_ids(name, texts)]


def documents(spark):
    texts = odd_texts(200) + ["word " * 3000, "x y " * 2048]
    rows = [(7 * i % 1009, t, "clash") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)


def test_packing_places_every_token_once(spark):
    rows, docs = documents(spark)
    ids = {r[0]: x for r, x in zip(rows, library_ids("word_bpe_49k.json", [r[1] for r in rows]))}
    taken, sequences = {}, {}
    for r in pack_documents(docs).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 2048 * r.piece and len(part) == r.length <= 2048
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert taken == {doc: len(x) for doc, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(taken.values()) / 2048 + 1


def fewest(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity:
                place(i + 1, bins[:k] + [bins[k] + items[i]] + bins[k + 1:])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_fixed_sequences_keep_the_optimum():
    rng = random.Random(0)
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        counts = {n: items.count(n) for n in items}
        left = dict(counts)
        fixed = sum(n for n, _ in fix_dominating(left, capacity))
        rest = [n for n, k in left.items() for _ in range(k)]
        assert fixed + fewest(rest, capacity) == fewest(items, capacity)
        patterns = pack_lengths(counts, capacity)
        assert all(sum(n * k for n, k in held) <= capacity for _, held in patterns)
        assert {n: sum(c * k for c, held in patterns for m, k in held if m == n) for n in counts} == counts


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ids = rng.integers(0, int(rng.integers(1, 6)), int(rng.integers(0, 400))).astype(np.uint32)
        rules, lengths, symbols = compress(ids, int(rng.integers(2, 5)))
        assert unfold(rules, symbols).tolist() == ids.tolist()
        if len(ids):
            start, stop = sorted(rng.integers(0, len(ids) + 1, 2))
            assert read_tokens(rules, lengths, symbols, start, stop).tolist() == ids[start:stop].tolist()


def test_archive_round_trip(spark, scratch):
    rows, docs = documents(spark)
    path = scratch("archive")
    write_token_archive(docs, path, shard_tokens=2000)
    ids = {r[0]: x for r, x in zip(rows, library_ids("byte_bpe_50k.json", [r[1] for r in rows]))}
    before = 0
    for r in read_token_archive(spark, path).orderBy("doc_id").collect():
        assert (r.start, bytes(r.ids)) == (before, ids[r.doc_id].tobytes())
        before += len(ids.pop(r.doc_id))
    assert not ids


def test_reading_does_not_shuffle_the_archive(spark, scratch):
    path = scratch("archive")
    write_token_archive(documents(spark)[1], path, shard_tokens=2000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large archive
    try:
        plan = read_token_archive(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs).count() == 0
    write_token_archive(docs, scratch("empty"))


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(4)
    for _ in range(200):
        ids = rng.integers(0, int(rng.integers(1, 9)), int(rng.integers(2, 400))).astype("<u4")
        symbols = compress(ids, 4)[2]
        assert max(Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist())).values(), default=0) < 4


def test_grammar_covers_long_repeats():
    """A made-up passage of 3000 ids, 16 times: it ends up as few symbols."""
    rng = np.random.default_rng(8)
    passage = rng.integers(0, 50_000, 3000)
    ids = np.concatenate([np.append(passage, rng.integers(0, 50_000, 2)) for _ in range(16)]).astype("<u4")
    rules, lengths, symbols = compress(ids)
    assert lengths.max() > 1000 and len(symbols) < 16 * 20
    assert (unfold(rules, symbols) == ids).all()
    assert (read_tokens(rules, lengths, symbols, 2500, 7000) == ids[2500:7000]).all()
