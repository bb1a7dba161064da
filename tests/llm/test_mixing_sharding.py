from __future__ import annotations

import random
import zlib

import pytest

from emberline.llm.mixing import mix_sources, mixed_documents
from emberline.llm.sharding import balanced_shards
from tests.llm.brute import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, number string"


def documents(n=400, sources=("b", "a", None, "c", "é", "D"), seed=2):
    """Made-up documents; the first source holds a third of the rows."""
    rng = random.Random(seed)
    texts = [None, "", " \n", *(" ".join(["w"] * rng.randint(1, 60)) for _ in range(n)), "long " * 5000]
    return [(i, t, "en", sources[0] if i % 3 == 0 else rng.choice(sources), 0, "x", "y") for i, t in enumerate(texts)]


def expected_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    stopped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in stopped]
        share = (total - sum(stopped.values())) / (sum(weight[s] for s in free) or 1)
        over = {s: 3 * sizes[s] for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return stopped | {s: share * weight[s] for s in free}
        stopped |= over


def test_sources_meet_their_targets(spark):
    rows = documents()
    found = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    words = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r.doc_id: r["size"] for r in found} == words
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + words[r[0]]
    for source, target in expected_targets(sizes).items():
        own = [r for r in found if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        # At most half of a long document too much or too little.
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own) / 2
    assert all(r.taken % (r["size"] or 1) == 0 and r.taken <= 3 * r["size"] and r.taken == sum(c.words for c in r.copies) for r in found)
    first = [r.copies[0].position for r in found if r.copies]
    assert first == sorted(first) and 0 < first[0] and first[-1] < 1
    assert not any(r.copies for r in found[len(first):])


def test_curriculum_follows_the_schedule(spark):
    rows = [(i, "w", None, "ab"[i % 2], 0, "", "") for i in range(4000)]
    phases = ((3.0, 1.0), (1.0, 3.0))
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1.0, 1.0), phases=phases)
    early = {s: 0 for s in "ab"}
    for r in found.collect():
        early[r.source] += sum(c.position < 0.5 for c in r.copies)
    assert early == {"a": 1500, "b": 500}


def test_mixed_documents_are_whole(spark):
    rows = documents(60)
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = {r.doc_id: sorted(c.words for c in r.copies) for r in mix_sources(docs).collect()}
    mixed, taken = mixed_documents(docs), {}
    assert mixed.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    for r in mixed.collect():
        assert texts[r.doc_id] == r.text
        taken.setdefault(r.doc_id, []).append(len(WORD.findall(r.text)))
    assert {k: sorted(v) for k, v in taken.items()} == {k: v for k, v in plan.items() if v}


def test_missing_and_repeated_ids(spark):
    """Each row is read as often as planned for it, none n times n."""
    rows = [(None, f"a {i % 3}", "en", "s", 0, "", "") for i in range(9)] + [(5, "b c", "en", "s", 0, "", "")] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = sum(r.taken for r in mix_sources(docs).collect())
    mixed = mixed_documents(docs).collect()
    assert taken == 26 == sum(len(r.text.split()) for r in mixed)
    assert sorted(map(str, map(tuple, mixed))) == sorted(map(str, rows))


def test_shards_are_contiguous_and_even(spark):
    rows = documents()
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), 7).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    ordered = sorted(found, key=lambda r: r.doc_id)
    assert [(r.shard, r.slot) for r in ordered] == sorted((r.shard, r.slot) for r in found)
    for shard in range(7):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 7) <= max(r["size"] for r in found)


def test_no_documents_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == balanced_shards(empty).count() == 0
    twice = spark.createDataFrame([(None, None, None, None, 0, "", "")] * 3 + [(1, "a b", "", "s", 0, "", "")] * 2, SCHEMA)
    assert sorted(r.slot for r in balanced_shards(twice, 1).collect()) == list(range(5))
    assert sum(r.taken for r in mix_sources(twice).collect()) == 4
