"""Word and character statistics over a corpus of text lines.

Functions take a DataFrame of lines in column ``line`` (with ``path`` and
``line_no`` where an analysis needs them). ``corpus_lines`` turns a table of
raw values -- which may end in a carriage return, as lines of CRLF files do --
into that form; ``read_text_lines`` already returns stripped lines. Lines are
split by ``emberline.functions.tokens``; words are compared byte for byte, so
case matters and the empty token is a word.

Every count is a grouping with map-side partial aggregation: a task shuffles
one row per distinct word it saw, so Zipf-distributed text with a few very
hot words costs no more than uniform text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import characters, line_text, tokens
from emberline.operators.ranking import top_k_per_group
from emberline.operators.relational import group_count, top_k
from emberline.operators.sketches import approx_distinct, approx_top_items


def corpus_lines(table: DataFrame, value_col: str = "value") -> DataFrame:
    """The table's columns with ``line``: the value minus one trailing CR."""
    return table.withColumn("line", line_text(value_col))


def words(lines: DataFrame) -> DataFrame:
    """``word`` only, one row per token (no positions, for counting)."""
    return lines.select(F.explode(tokens("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, count``: occurrences of each distinct word over all lines."""
    return group_count(words(lines), ["word"])


def frequent_words(lines: DataFrame, threshold: int = 2) -> DataFrame:
    """Words occurring at least ``threshold`` times (inclusive)."""
    return word_count(lines).filter(F.col("count") >= threshold)


def char_count(lines: DataFrame, threshold: int = 2) -> DataFrame:
    """``ch, count`` over the distinct frequent words: each kept word adds each
    of its characters once per position, whatever its own count."""
    kept = frequent_words(lines, threshold)
    return group_count(kept.select(F.explode(characters("word")).alias("ch")), ["ch"])


def file_key_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``path, rank, word, count, files,
    score``. The score is the word's count in the file times the logarithm of all
    files over the ``files`` that contain it; ties by word in byte order."""
    counts = lines.select("path", F.explode(tokens("line")).alias("word")).groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.agg(F.count_distinct("path")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * F.log(all_files / F.col("files")), 6))
    return (top_k_per_group(scored, ["path"], [F.desc("score"), F.asc("word")], k, bucket_by=["word"])
            .select("path", F.col("rank").cast("int").alias("rank"), "word", "count", "files", "score"))


def split_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``path, line_no, pos`` (1-based), ``word``."""
    return (lines
            .select("path", "line_no", F.posexplode(tokens("line")).alias("p", "word"))
            .select("path", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def top_words(lines: DataFrame, k: int = 35) -> DataFrame:
    """The ``k`` most frequent words; ties by word in UTF-8 byte order."""
    return top_k(word_count(lines), [F.desc("count"), F.asc("word")], k)


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """``path, word, count`` within each file."""
    tok = lines.select("path", F.explode(tokens("line")).alias("word"))
    return group_count(tok, ["path", "word"])


def letter_frequency(lines: DataFrame, method: str = "words") -> DataFrame:
    """``ch, count``: every character of every line except the space, weighted
    by how often it occurs.

    The space is the only separator, so a line's non-space characters are
    exactly those of its tokens. With ``method="words"`` (the default) words
    are counted first -- far fewer rows than characters on natural text --
    and each distinct word's characters are then weighted by its count; the
    shuffle carries each task's vocabulary. With ``method="chars"`` every
    character is exploded and counted directly: more work per row, but each
    task shuffles only the distinct characters it saw, which can win when
    the vocabulary is very large. Both give the same counts.
    """
    if method == "chars":
        chars = lines.select(F.explode(characters("line")).alias("ch")).filter(F.col("ch") != " ")
        return group_count(chars, ["ch"])
    if method != "words":
        raise ValueError(f"method must be 'words' or 'chars', not {method!r}")
    exploded = word_count(lines).select(F.explode(characters("word")).alias("ch"), "count")
    return exploded.groupBy("ch").agg(F.sum("count").alias("count"))


def line_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, all-space lines, tokens and characters
    (code points, spaces included). One aggregation, no explode."""
    line = F.col("line")
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(line == "", 1)).alias("empty_lines"),
                 F.count(F.when((line != "") & (F.rtrim(line) == ""), 1)).alias("space_lines"),
                 F.sum(F.size(tokens(line))).cast("bigint").alias("tokens"),
                 F.sum(F.char_length(line)).cast("bigint").alias("chars")))


def corpus_text_quality(table: DataFrame) -> DataFrame:
    """Per file, how many raw lines carry each kind of text fault: a CRLF
    line end, a tab, a leading or trailing space, a double space, a
    combining accent (U+0300 to U+036F, i.e. a decomposed letter) and a
    character outside the Basic Multilingual Plane. One aggregation over the
    raw ``value`` column; every test is a JVM string or regex check."""
    raw = F.col("value")
    line = line_text(raw)
    flags = {
        "crlf_lines": raw.endswith("\r"),
        "tab_lines": F.instr(raw, "\t") > 0,
        "padded_lines": line.startswith(" ") | line.endswith(" "),
        "double_space_lines": F.instr(raw, "  ") > 0,
        "combining_lines": raw.rlike(r"[\x{0300}-\x{036F}]"),
        "astral_lines": raw.rlike(r"[\x{10000}-\x{10FFFF}]"),
    }
    return table.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])


def approx_top_words(lines: DataFrame, k: int = 35, max_items_tracked: int = 10000) -> DataFrame:
    """Approximately the ``k`` most frequent words with estimated counts, from a
    fixed-size frequent-items sketch per task (see ``approx_top_items``)."""
    top = words(lines).agg(approx_top_items("word", k, max_items_tracked).alias("t"))
    return (top.select(F.explode("t").alias("e"))
            .select(F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("count")))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: an estimate of the number of distinct words."""
    return words(lines).agg(approx_distinct("word", rsd).alias("distinct_words"))


# DuckDB statements computing the same results over the ``corpus_lines`` table.
# They restate the tokenising rule independently of Spark for use as oracles.
_DUCKDB_TOKENS = r"""
WITH lines AS (
  SELECT path, line_no, regexp_replace(value, '\r$', '') AS line FROM corpus_lines
), arrays AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines
), toks AS (
  SELECT path, line_no, unnest(t) AS word FROM arrays
)
"""

WORD_COUNT_SQL = _DUCKDB_TOKENS + """
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

FREQUENT_WORDS_SQL = _DUCKDB_TOKENS + """
SELECT word, count(*) AS count FROM toks GROUP BY word HAVING count(*) >= 2
"""

CHAR_COUNT_SQL = _DUCKDB_TOKENS + r"""
, kept AS (SELECT word FROM toks GROUP BY word HAVING count(*) >= 2)
, chars AS (SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM kept)
SELECT ch, count(*) AS count FROM chars GROUP BY ch
"""

SPLIT_WORDS_SQL = r"""
WITH lines AS (
  SELECT path, line_no, regexp_replace(value, '\r$', '') AS line FROM corpus_lines
), arrays AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM lines
)
SELECT path, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM arrays
"""

TOP_WORDS_SQL = _DUCKDB_TOKENS + """
SELECT word, count(*) AS count FROM toks GROUP BY word ORDER BY count DESC, word LIMIT 35
"""

WORD_COUNT_BY_FILE_SQL = _DUCKDB_TOKENS + """
SELECT path, word, count(*) AS count FROM toks GROUP BY path, word
"""

LETTER_FREQUENCY_SQL = r"""
WITH lines AS (SELECT regexp_replace(value, '\r$', '') AS line FROM corpus_lines),
chars AS (SELECT unnest(regexp_extract_all(line, '(?s).')) AS ch FROM lines)
SELECT ch, count(*) AS count FROM chars WHERE ch <> ' ' GROUP BY ch
"""

LINE_PROFILE_SQL = r"""
WITH lines AS (
  SELECT path, regexp_replace(value, '\r$', '') AS line FROM corpus_lines
)
SELECT path,
       count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '') AS space_lines,
       CAST(sum(CASE WHEN line = '' THEN 1
                     WHEN rtrim(line, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(line, ' '), ' ')) END) AS BIGINT) AS tokens,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM lines GROUP BY path
"""

READ_TEXT_LINES_SQL = r"SELECT regexp_replace(value, '\r$', '') AS value FROM corpus_lines"

CORPUS_TEXT_QUALITY_SQL = r"""
WITH l AS (SELECT path, value, regexp_replace(value, '\r$', '') AS line FROM corpus_lines)
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE suffix(value, chr(13))) AS crlf_lines,
       count(*) FILTER (WHERE contains(value, chr(9))) AS tab_lines,
       count(*) FILTER (WHERE prefix(line, ' ') OR suffix(line, ' ')) AS padded_lines,
       count(*) FILTER (WHERE contains(value, '  ')) AS double_space_lines,
       count(*) FILTER (WHERE regexp_matches(value, '[\x{0300}-\x{036F}]')) AS combining_lines,
       count(*) FILTER (WHERE regexp_matches(value, '[\x{10000}-\x{10FFFF}]')) AS astral_lines
FROM l GROUP BY path
"""

FILE_KEY_WORDS_SQL = _DUCKDB_TOKENS + """
, counts AS (SELECT path, word, count(*) AS count FROM toks GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY 1),
scored AS (
  SELECT path, word, count, files,
         round(count * ln((SELECT count(DISTINCT path) FROM corpus_lines) / files), 6) AS score
  FROM counts JOIN spread USING (word))
SELECT path, CAST(rank AS INTEGER) AS rank, word, count, files, score FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= 10
"""
