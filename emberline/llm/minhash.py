"""Near-duplicate documents by circulant MinHash."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.similar import map_batches, pack_sketches, signatures, similar_components
from emberline.llm.storage import saved
from emberline.llm.textarrays import find_words, hash_words, lower_ascii, mix64, shingle_sets, text_pieces
from emberline.sources import load_table
from emberline.sources.tables import WorkingTables

# 24 bands of 4 coordinates: a pair at similarity 0.75 shares a band with
# probability 0.9999, one at 0.2 with 0.04.
BANDS = 24
ROWS = 4


def circulant_hash(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th of a family of hashes made from two permutations of the 32-bit
    integers: the first (already applied to ``values``) scatters elements over
    a ring, the second ranks the ring's places and is shifted by k for the k-th
    hash. Shifting replaces one independent permutation per coordinate."""
    out = values + np.uint32(k)
    out ^= out >> np.uint32(16)
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    out *= np.uint32(0xC2B2AE35)
    return out


def document_shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, values, bounds)`` per piece: each text's distinct shingles."""
    for row, offsets, data in text_pieces(texts):
        data = lower_ascii(data)
        starts, ends, first = find_words(offsets, data)
        yield (row, *shingle_sets(hash_words(data, starts, ends), first, words))


def describe(words: int, bands: int, rows: int) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """A step over batches of ``doc_id, text`` that gives each text's number of
    shingles, two digests of their set, its bands and its sketch."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, values, bounds in document_shingles(batch.column("text"), words):
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            digest = np.zeros((2, len(size)), np.uint64)
            keys = np.empty((0, bands), np.int64)
            packed = np.full(len(size), None, object)
            if len(full):
                cuts = bounds[full]
                digest[0, full] = np.add.reduceat(mix64(values), cuts)
                digest[1, full] = np.add.reduceat(mix64(values ^ np.uint64(0x5851F42D4C957F2D)), cuts)
                ring = (values >> np.uint64(32)).astype(np.uint32)
                # Sketches are packed 32 numbers at a time; the rest stays 0 in all of them.
                sketch = np.zeros((len(full), -(-bands * rows // 32) * 32), np.uint8)
                keys = signatures(ring, np.append(cuts, len(ring)), bands, rows, circulant_hash, sketch)
                packed[full] = [x.tobytes() for x in pack_sketches(sketch)]
            ends = np.concatenate([[0], np.cumsum(size > 0) * bands]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(size)), pa.array(size), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.astype(np.int32).ravel())),
                 pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "bands", "sketch"])

    return work


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, bands: int = BANDS,
                    rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are split into words and lower-cased (A to Z). Two documents are
    linked when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent``/100; ``component_id`` is the smallest id
    that links reach, and ``kept`` marks that document. Circulant MinHash bands
    propose pairs, sketches drop most chance ones, full sets decide.

    A text with fewer words is one shingle. A NULL, empty or blank text has
    none and is linked to nothing: it keeps its own id and is kept. Documents
    with equal sets form one class before any comparison. Rows that repeat a
    ``doc_id`` with an equal text give equal rows. A row without an id can't
    represent a group: its ``component_id`` is that of the documents with the
    same shingles, or NULL, and it is kept only if that is NULL. Other columns
    of ``docs`` are not used.
    """
    described = saved(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
        "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<int>, sketch binary",
        describe(words, bands, rows)))
    classes = saved(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest_1", "digest_2").agg(
        F.min("doc_id").alias("item"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")))

    def sets_of(members: DataFrame) -> DataFrame:
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row, values, bounds in document_shingles(batch.column("text"), words):
                cuts = pa.array((bounds * 8).astype(np.int32))
                elements = pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                                 [None, cuts.buffers()[1], pa.py_buffer(values.tobytes())])
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item"), part.column("component"), part.column("tiles"), elements],
                    ["item", "component", "tiles", "elements"])

        texts = docs.select(F.col("doc_id").cast("long").alias("item"), F.col("text").cast("string").alias("text"))
        return map_batches(texts.join(members, "item"),
                           "item long, component long, tiles array<int>, elements binary", work)

    with WorkingTables(docs.sparkSession) as tables:
        linked = similar_components(classes, sets_of, percent, tables)
    named = classes.join(linked.withColumnRenamed("node", "item"), "item", "left").select(
        "digest_1", "digest_2", F.coalesce("component", "item").alias("class_component"))
    found = described.drop("bands", "sketch").join(named, ["digest_1", "digest_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(load_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    Of rows that repeat a ``doc_id`` one stays. Rows without one are documents of
    their own, which stand behind those with an id; equal ones count as one.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    own = F.coalesce(F.col("doc_id").cast("long"), text_hash.bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))
    kept = near_duplicates(docs.select(own.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("own_id")).distinct()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), own.alias("own_id"), text_hash.alias("text_hash"))
    first = F.row_number().over(Window.partitionBy("own_id").orderBy("text_hash"))
    return rows.join(kept, "own_id", "left_semi").withColumn("first", first).where("first = 1").select("doc.*")
