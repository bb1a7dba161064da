from pyspark.sql import functions as F

from emberline.functions.text import characters, line_text, tokens
from emberline.plans import words
from tests.conftest import rows


def corpus(spark, lines, path="f1"):
    data = [(path, i + 1, v) for i, v in enumerate(lines)]
    return words.corpus_lines(spark.createDataFrame(data, "path string, line_no bigint, value string"))


def test_tokens_follow_java_split(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "a  ": ["a"],
        "   ": [],
        "a\tb c": ["a\tb", "c"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", tokens("line").alias("t")).collect()}
    assert got == cases


def test_one_trailing_carriage_return_removed(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("\r",)], "v string")
    got = [r.l for r in df.select(line_text("v").alias("l")).collect()]
    assert got == ["a", "a\r", "a\rb", ""]


def test_characters_are_code_points(spark):
    # made-up strings covering an emoji outside the BMP and a combining accent
    df = spark.createDataFrame([("a😀b",), ("é",), ("",)], "w string")
    got = [r.c for r in df.select(characters("w").alias("c")).collect()]
    assert got == [["a", "😀", "b"], ["e", "́"], []]


FIXTURE = ["ab ab ab  Ab", " bb bb  ", "", "   ", "c! c! z"]


def test_word_count_fixture(spark):
    got = rows(words.word_count(corpus(spark, FIXTURE)))
    assert got == sorted([("ab", 3), ("", 3), ("bb", 2), ("c!", 2), ("Ab", 1), ("z", 1)])


def test_frequent_words_and_char_count_fixture(spark):
    lines = corpus(spark, FIXTURE)
    assert rows(words.frequent_words(lines)) == sorted([("ab", 3), ("", 3), ("bb", 2), ("c!", 2)])
    assert rows(words.char_count(lines)) == sorted([("a", 1), ("b", 3), ("c", 1), ("!", 1)])


def test_char_count_ignores_word_frequency(spark):
    assert rows(words.char_count(corpus(spark, ["ab ab ab z"]))) == [("a", 1), ("b", 1)]


def test_split_words_positions(spark):
    got = rows(words.split_words(corpus(spark, ["x  y", "   ", ""])))
    assert got == [("f1", 1, 1, "x"), ("f1", 1, 2, ""), ("f1", 1, 3, "y"), ("f1", 3, 1, "")]


def test_top_words_ties_by_byte_order(spark):
    got = [tuple(r) for r in words.top_words(corpus(spark, ["b a B", "a b B"]), k=2).collect()]
    assert got == [("B", 2), ("a", 2)]


def test_letter_frequency_counts_every_non_space(spark):
    lines = corpus(spark, ["ab a\t", "  b", ""])
    assert rows(words.letter_frequency(lines)) == sorted([("a", 2), ("b", 2), ("\t", 1)])


def test_line_profile(spark):
    lines = corpus(spark, ["a b", "", "  ", "x\r"], path="p")
    got = [tuple(r) for r in words.line_profile(lines).collect()]
    assert got == [("p", 4, 1, 1, 4, 6)]


def test_word_count_by_file_sums_to_word_count(spark, sf001):
    from emberline import reports
    by_file = reports.word_count_by_file(spark, sf001).groupBy("word").agg(F.sum("count").alias("c"))
    total = reports.word_count(spark, sf001)
    diff = by_file.join(total, "word", "full_outer").filter(F.col("c").isNull() | (F.col("c") != F.col("count")))
    assert diff.count() == 0


def test_empty_corpus(spark):
    empty = corpus(spark, [])
    assert words.word_count(empty).count() == 0
    assert words.char_count(empty).count() == 0


def test_letter_frequency_methods_agree(spark, sf001):
    lines = words.corpus_lines(spark.read.parquet(f"{sf001}/corpus_lines.parquet"))
    by_words = words.letter_frequency(lines, method="words")
    by_chars = words.letter_frequency(lines, method="chars")
    assert by_words.exceptAll(by_chars).count() == 0 and by_chars.exceptAll(by_words).count() == 0
