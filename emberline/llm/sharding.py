"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.prefix import running_totals
from emberline.llm.storage import saved
from emberline.sources import load_table

# What a document takes besides its text: its length field.
ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents, in the order of their ids, into ``shards`` contiguous
    shards that differ in size by less than one document on either side.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The size
    is the text's UTF-8 bytes plus 8. Every task adds up its own range of ids;
    the ranges' totals give each document its place in the whole table's bytes,
    which is cut at equal targets. A document belongs to the shard that holds
    its middle byte. ``slot`` counts from 0 within a shard.

    NULL texts count as empty and NULL ids come first. Repeated rows each take a
    slot. ``grown_shard`` is NULL: a shard's bounds move with the shard count.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    placed = running_totals(sized, ["doc_id", "text_crc32", "size"], ["size"]).withColumn(
        "shard", F.expr(f"int((2 * before_size + size) * {shards} div (2 * {total}))"))
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row_number").alias("first")))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row_number") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return balanced_shards(load_table(spark, tables_dir, "documents"))
