"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import line_text


def read_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of every file under ``path`` as ``value STRING``.

    Lines end at a line feed; one carriage return before it (a CRLF file) is
    removed, any other carriage return stays. Empty and all-space lines are
    rows and no extra row follows the final line end. Files are split into
    blocks, so one large file is read by many tasks. With ``with_file`` a
    ``path`` column names the file each line came from. Partition-style
    folder names are not turned into columns.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    df = reader.text(path)
    cols = [line_text("value").alias("value")]
    if with_file:
        cols.insert(0, F.col("_metadata.file_path").alias("path"))
    return df.select(*cols)


def write_text_files(lines: DataFrame, path: str, file_col: str, order_col: str,
                     value_col: str = "value") -> None:
    """Write one text file per distinct ``file_col`` value, lines in
    ``order_col`` order, each ending in a line feed.

    Files are laid out as ``<path>/<file_col>=<value>/part-*.txt``. Lines are
    range-partitioned on (file, line), so a very large file is split over
    several tasks; it then becomes consecutive part files whose names sort in
    line order, which a reader of the folder sees as one ordered text.
    """
    (lines.select(file_col, order_col, value_col)
     .repartitionByRange(file_col, order_col)
     .sortWithinPartitions(file_col, order_col)
     .select(file_col, value_col)
     .write.mode("errorifexists")
     .option("lineSep", "\n")
     .partitionBy(file_col)
     .text(path))
