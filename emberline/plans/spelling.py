"""Words that differ by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.relational import stored


def spelling_neighbours(counts: DataFrame) -> DataFrame:
    """Pairs of words (``word, count``) of which one becomes the other by inserting,
    deleting or replacing one code point: ``word, neighbour, word_count,
    neighbour_count``, the word first in byte order first.

    Words are never compared pair by pair. Each is listed under every way of taking
    out one character: two words with the same rest and place differ by a replaced
    character, and a word that equals another's rest by a missing one. Hashes stand
    for the rests, so a very long word takes little room; distances are checked.
    """
    words = stored(counts.filter(F.col("word") != "").select("word", "count"))
    rest = lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))
    cut = stored(words.select("word", "count", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.char_length("word")), lambda i: F.xxhash64(rest(i)))).alias("place", "rest")))
    other = lambda df, *keys: df.select(F.col("word").alias("neighbour"), F.col("count").alias("neighbour_count"), *keys)
    replaced = cut.join(other(cut, "place", "rest"), ["place", "rest"]).filter("word < neighbour")
    missing = cut.drop("place").distinct().join(other(words, F.xxhash64("word").alias("rest")), "rest")
    pairs = replaced.select("word", "neighbour", "count", "neighbour_count").unionByName(
        missing.select("word", "neighbour", "count", "neighbour_count")).filter(F.levenshtein("word", "neighbour", 1) == 1)
    ordered = F.col("word") < F.col("neighbour")
    return pairs.select(
        F.least("word", "neighbour").alias("word"), F.greatest("word", "neighbour").alias("neighbour"),
        F.when(ordered, F.col("count")).otherwise(F.col("neighbour_count")).alias("word_count"),
        F.when(ordered, F.col("neighbour_count")).otherwise(F.col("count")).alias("neighbour_count")).distinct()


# DuckDB statement over the ``corpus_lines`` table, comparing all pairs.
SPELLING_NEIGHBOURS_SQL = r"""
WITH split AS (SELECT unnest(string_split(regexp_replace(value, '\r$', ''), ' ')) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS n FROM split WHERE word <> '' GROUP BY word HAVING count(*) >= 2),
codes AS (SELECT word, n, list_transform(string_split(word, ''), lambda c: unicode(c)) AS c, len(string_split(word, '')) AS size FROM counts)
SELECT a.word, b.word AS neighbour, a.n AS word_count, b.n AS neighbour_count
FROM codes a JOIN codes b ON a.word < b.word AND abs(a.size - b.size) <= 1
WHERE CASE WHEN a.size = b.size THEN len(list_filter(range(1, a.size + 1), lambda i: a.c[i] <> b.c[i])) = 1
      WHEN a.size > b.size THEN len(list_filter(range(1, a.size + 1), lambda i: a.c[1:i-1] || a.c[i+1:] = b.c)) > 0
      ELSE len(list_filter(range(1, b.size + 1), lambda i: b.c[1:i-1] || b.c[i+1:] = a.c)) > 0 END
"""
