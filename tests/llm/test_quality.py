from __future__ import annotations

import os
import random
from collections import Counter

from emberline.llm.quality import MOST_REPEATED, MOST_REPEATED_LINES, repetition_quality
from emberline.sources import load_table
from tests.llm.brute import WORD


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    total = sum(map(len, words))

    def covered(size, first_too):
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        count, seen, inside = Counter(windows), set(), set()
        for i, w in enumerate(windows):
            if count[w] > 1 and (first_too or w in seen):
                inside.update(range(i, i + size))
            seen.add(w)
        return inside

    repeat_words = len(covered(3, True))
    failed = len(words) < 50 or 100 * repeat_words > 50 * len(words)
    seen, dup, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup += 1
                dup_chars += sum(map(len, WORD.findall(line)))
            seen.add(line)
    bad = dup_chars > MOST_REPEATED_LINES * total or any(
        sum(len(words[i]) for i in covered(n, False)) > share * total for n, share in MOST_REPEATED.items())
    return len(words), total, sum(c in "#*$%&|<>" for c in text), dup, repeat_words, failed, not failed and not bad


def made_texts():
    """Made-up texts with repeated passages and lines."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé#<\U0001F600") for _ in range(rng.randint(1, 5)))
    out = [None, "", "\n\n", " \n a \n a ", "x" * 300]
    for _ in range(250):
        pool = [word() for _ in range(rng.choice([5, 40, 400]))]
        parts = [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 30))]
        out.append("\n".join(rng.choice(parts) if rng.random() < 0.2 else p for p in parts))
    return out


def test_matches_plain_rules(spark, data_root):
    rows = list(enumerate(made_texts()))
    docs = load_table(spark, os.path.join(data_root, "odd"), "documents").select("doc_id", "text")
    made = spark.createDataFrame(rows, "doc_id long, text string")
    verdicts = set()
    for table in (made, docs):
        texts = dict(map(tuple, table.collect()))
        for r in repetition_quality(table).collect():
            assert tuple(r)[1:] == expected(texts[r.doc_id]), texts[r.doc_id]
            verdicts.add((r.base_failed, r.kept))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_no_rows(spark):
    assert repetition_quality(spark.createDataFrame([], "doc_id long, text string, kept int")).count() == 0
