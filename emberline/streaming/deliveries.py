"""An archive of a feed that delivers some lines more than once.

A line is known by its sequence number. The archive is partitioned by blocks of
neighbouring numbers, so a micro-batch looks up its lines in the few blocks that
they belong to. Nothing else is remembered: memory doesn't grow with the feed, and
a repeated delivery is recognised however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.sources.tables import read_written
from emberline.streaming.feed import BATCH

# Sequence numbers in a block.
BLOCK_LINES = 1_000_000

_ARCHIVE = "seq bigint, arrived_at timestamp, value string, block bigint, batch_id bigint"


def add_first_deliveries(lines: DataFrame, archive: str, batch_id: int, block_lines: int = BLOCK_LINES) -> None:
    """Add the lines of a micro-batch that ``archive`` doesn't hold yet.

    They go to partitions of their own, ``block=<b>/batch_id=<n>``. A micro-batch
    that is replayed after a failure ignores and replaces those, so it may have been
    cut short anywhere.
    """
    spark = lines.sparkSession
    fresh = lines.select("seq", "arrived_at", "value", F.floor(F.col("seq") / block_lines).cast("bigint").alias("block"))
    blocks = [r.block for r in fresh.select("block").distinct().collect()]
    known = read_written(spark, archive, _ARCHIVE, [f"block={b}" for b in blocks]).filter(F.col("batch_id") != batch_id)
    (fresh.dropDuplicates(["seq"]).join(known.select("block", "seq"), ["block", "seq"], "left_anti")
     .select("seq", "arrived_at", "value", "block", F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(archive))


def start_first_deliveries(stream: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None,
                           block_lines: int = BLOCK_LINES) -> StreamingQuery:
    """Archive each line of ``stream`` (``seq, arrived_at, value``) once. Rows with
    equal ``seq``, which is never NULL, are deliveries of the same line. Progress is
    kept in ``checkpoint``; an archive has one writing query, which keeps its
    ``block_lines``."""
    return (stream.writeStream.foreachBatch(lambda batch, n: add_first_deliveries(batch, archive, n, block_lines))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": BATCH})).start())


def read_first_deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """``seq, arrived_at, value`` of every line received so far."""
    return read_written(spark, archive, _ARCHIVE).select("seq", "arrived_at", "value")
