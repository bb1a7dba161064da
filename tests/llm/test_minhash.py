from __future__ import annotations

import os
import random

import pytest

from emberline.llm.minhash import BANDS, ROWS, describe, drop_near_duplicates, near_duplicates
from emberline.llm.similar import alike_links, map_batches, similar_within
from emberline.llm.textarrays import find_words, hash_words, text_pieces
from emberline.sources import load_table
from tests.llm.brute import WORD, components, shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, item long, component string"


def expected(rows):
    ids, sets = [r[0] for r in rows], [shingles(r[1]) for r in rows]
    found = components(ids, lambda i, j: bool(sets[i]) and bool(sets[j])
                       and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    return {(i, len(s), found[i], found[i] == i) for i, s in zip(ids, sets)}


def documents():
    """Made-up texts: copies, edited copies, short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 12)))
    texts = []
    for size in (6, 12, 40, 200, 3000):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, size // 40, size // 25, size // 10):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", "  \n\t", "one", "One", "two words", "two  words\n", "x" * 500, "x" * 501, "a b c d", "a b c d e",
              "É é", "é é", "A b", "tail \U0001F600 emoji in five words", "Tail \U0001F600 emoji in FIVE words"]
    rng.shuffle(texts)
    return [(3 * i - 20, t, None, "s", None, 1, "c") for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_tables_match_brute_force(spark, data_root):
    docs = load_table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected(rows)


def test_empty_repeated_and_unnamed_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "only here"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(map(str, found[:0])) + sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c}, kept={k})"
        for i, n, c, k in [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True), (None, 0, None, True)])


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _, k in expected(documents()) if k}


def test_missing_and_repeated_ids_leave_one_document_each(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (7, text), (7, text), (None, "alone and unique"), (None, "alone and unique"), (None, None), (8, "x y"), (3, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(7, text), (None, "alone and unique"), (None, None), (8, "x y"), (3, None)]))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from emberline.llm import similar
    monkeypatch.setattr(similar.deal_blocks, "__defaults__", (4, 10_000))
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(70):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 4])):
            copy[rng.randrange(60)] = f"x{rng.random()}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_unlike_documents_with_a_common_footer_are_no_candidates(spark):
    """A third of each text's shingles comes from the footer."""
    rng = random.Random(4)
    footer = " ".join(f"footer{i}" for i in range(24))
    rows = [(i, " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(40)) + " " + footer) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (2000, rows[0][1] + " more")], "doc_id long, text string")
    items = map_batches(docs, "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<int>, sketch binary",
                        describe(5, BANDS, ROWS)).withColumnRenamed("doc_id", "item")
    assert {tuple(sorted(r)) for r in alike_links(items).collect()} == {(0, 2000)}


@pytest.mark.parametrize("piece", [1, 50, 1 << 20])
def test_words_of_pieces(piece):
    import pyarrow as pa
    texts = [r[1] for r in documents()]
    seen = {}
    for row, offsets, data in text_pieces(pa.array(["skipped", *texts]).slice(1), piece):
        starts, ends, first = find_words(offsets, data)
        hashes = hash_words(data, starts, ends)
        for i in range(len(offsets) - 1):
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])]
            assert words == WORD.findall(texts[row + i] or "")
            for w, h in zip(words, hashes[first[i]:first[i + 1]].tolist()):
                assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)


def test_groups_of_sets():
    import numpy as np
    sets = [np.array(x, np.uint64) for x in ([1, 2, 3, 4], [9], [1, 2, 3, 4, 5], [2, 3, 4, 5], [9, 10])]
    assert similar_within(sets, 75).tolist() == [0, 1, 0, 0, 4]
    assert similar_within(sets, 50).tolist() == [0, 1, 0, 0, 1]
