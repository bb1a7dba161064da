"""Phrases, passages and spellings against plain searches. All texts are made up."""

import os
import random

import duckdb
import pytest

from emberline import reports
from emberline.plans import spelling


def corpus(spark, files):
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def plain_passage(path, texts):
    """Longest first, then leftmost: every passage is looked up in every other file."""
    within = lambda part, words: any(words[i:i + len(part)] == part for i in range(len(words) - len(part) + 1))
    words = texts[path]
    for size in range(len(words), 0, -1):
        for i in range(len(words) - size + 1):
            files = sum(within(words[i:i + size], other) for other in texts.values())
            if files > 1:
                return i + 1, size, " ".join(words[i:i + size]), files


def test_spelling_neighbours(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("aé😀", k=rng.randint(1, 4))) for _ in range(60)} | {"ab", "ba", "", "z" * 3000, "z" * 2999}
    near = lambda v, w: (len(v) == len(w) and sum(a != b for a, b in zip(v, w)) == 1) or (
        abs(len(v) - len(w)) == 1 and any(max(v, w, key=len)[:i] + max(v, w, key=len)[i + 1:] == min(v, w, key=len) for i in range(max(len(v), len(w)))))
    counts = {w: i for i, w in enumerate(sorted(words))}
    got = [tuple(r) for r in spelling.spelling_neighbours(spark.createDataFrame(list(counts.items()), "word string, count long")).collect()]
    in_order = lambda v, w: v.encode() < w.encode()
    assert sorted(got) == sorted((v, w, counts[v], counts[w]) for v in words for w in words if v and w and in_order(v, w) and near(v, w))


@pytest.mark.parametrize("name, sql", [("spelling_neighbours", spelling.SPELLING_NEIGHBOURS_SQL)])
def test_matches_duckdb(spark, data_root, name, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW corpus_lines AS SELECT * FROM '{data_root}/odd/corpus_lines.parquet'")
    assert sorted(map(tuple, getattr(reports, name)(spark, f"{data_root}/odd").collect())) == sorted(con.execute(sql).fetchall())
