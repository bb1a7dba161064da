"""Token archives compressed by a grammar, readable from any token on."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.similar import map_batches
from emberline.llm.tokens import batches_of_text, vocabulary_file, word_encoder
from emberline.session import fresh_path
from emberline.llm.storage import checkpoint_folder
from emberline.operators.relational import bounded_broadcast
from emberline.sources import load_table

# Tokens that share a grammar, and how often a pair must occur in a pass to get a rule.
SHARD_TOKENS = 1 << 20
LEAST_PAIRS = 16
# Symbols from here on stand for rules; token ids are below.
FIRST_RULE = 1 << 20

ARCHIVE_SCHEMA = ("part int, shard int, doc_ids array<long>, doc_tokens array<long>, rules binary, "
                  "rule_lengths binary, symbols binary")


def _in_order(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``pairs`` (numbers of so many bits) sorted, and the place that each had."""
    room = len(pairs).bit_length()
    if bits + room > 64:
        order = np.argsort(pairs)
        return pairs[order], order
    # One sort of plain numbers, with the place in the low bits, is several times faster.
    ranked = np.sort(pairs << np.uint64(room) | np.arange(len(pairs), dtype=np.uint64))
    return ranked >> np.uint64(room), (ranked & np.uint64((1 << room) - 1)).astype(np.int64)


def compress(ids: np.ndarray, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rules, lengths, symbols)`` for a sequence of ids (Re-Pair).

    Each pass gives a new symbol to every pair of neighbours that occurs at least
    ``least`` times and replaces its occurrences; where two such pairs overlap,
    the more frequent one goes first. Passes end when no pair is that frequent. ``rules[i]`` is the pair that symbol
    ``FIRST_RULE + i`` stands for and ``lengths[i]`` the number of ids it unfolds to.

    A pair that was rare stays rare unless it has a new symbol, so each pass looks
    only at the places where the last one found a frequent pair or made a new one.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32)
    places = np.arange(len(symbols) - 1)
    while len(places):
        width = int(symbols.max()).bit_length()
        ranked, order = _in_order(symbols[places].astype(np.uint64) << np.uint64(width) | symbols[places + 1], 2 * width)
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        count = np.diff(np.append(starts, len(ranked)))
        often = np.flatnonzero(count >= least)
        if not len(often):
            break
        # Score by frequency; a pair's score is unique, so neighbours never tie
        # unless they are the same pair of equal symbols.
        by_score = often[np.argsort(count[often], kind="stable")]
        score_of = np.zeros(len(starts), np.int32)
        score_of[by_score] = np.arange(1, len(often) + 1)
        score = np.empty(len(places), np.int32)
        score[order] = np.repeat(score_of, count)
        places, score = places[score > 0], score[score > 0]
        near = np.diff(places) == 1
        before, after = np.append(0, score[:-1] * near), np.append(score[1:] * near, 0)
        at = np.arange(len(score))
        in_run = at - np.maximum.accumulate(np.where(score != before, at, 0))
        take = (score >= after) & ((score > before) | (score == before) & (in_run % 2 == 0))
        taken, score = places[take], score[take]
        apart = np.append(True, np.diff(taken) > 1)
        taken, pair = taken[apart], by_score[score[apart] - 1]
        used = np.zeros(len(starts), bool)
        used[pair] = True
        new = ranked[starts[used]]
        new = np.stack([new >> np.uint64(width), new & np.uint64((1 << width) - 1)], axis=1).astype(np.uint32)
        size = np.ones(new.shape, np.uint32)
        size[new >= FIRST_RULE] = lengths[new[new >= FIRST_RULE] - FIRST_RULE]
        symbols[taken] = FIRST_RULE + len(lengths) + np.cumsum(used)[pair] - 1
        rules.append(new)
        lengths = np.append(lengths, size.sum(axis=1, dtype=np.uint32))
        stays, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        stays[taken + 1] = False
        again[places] = again[taken] = again[np.maximum(taken - 1, 0)] = True
        symbols, again = symbols[stays], again[stays]
        places = np.flatnonzero(again[:-1])
    return np.concatenate(rules), lengths, symbols


def unfold(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(folded := np.flatnonzero(symbols >= FIRST_RULE)):
        pair = rules[symbols[folded] - FIRST_RULE]
        repeat = np.ones(len(symbols), np.int64)
        repeat[folded] = 2
        first = (np.cumsum(repeat) - repeat)[folded]
        symbols = np.repeat(symbols, repeat)
        symbols[first], symbols[first + 1] = pair[:, 0], pair[:, 1]
    return symbols


def read_tokens(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a compressed sequence, unfolding only the
    symbols that cover them."""
    size = np.ones(len(symbols), np.int64)
    folded = symbols >= FIRST_RULE
    size[folded] = lengths[symbols[folded] - FIRST_RULE]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return unfold(rules, symbols[a:b])[start - skipped:stop - skipped]


def write_token_archive(docs: DataFrame, path: str, vocabulary: str | None = None,
                        shard_tokens: int = SHARD_TOKENS) -> None:
    """Write every document's token ids, each ended by id 0, as a token archive
    in the new folder ``path``.

    Documents are in ascending ``doc_id`` order (NULL first) over ``part`` and
    ``shard``. A shard closes after the document that brings it to
    ``shard_tokens`` ids; it holds its documents' ids and token counts, its
    grammar, and its compressed ids. Numbers in binary columns are little-endian
    unsigned 32-bit integers. The archive is a Parquet table, so it can lie on
    any storage that Spark writes to, and a lost task is written again. NULL and
    empty texts are the end id alone.
    """
    name = vocabulary or vocabulary_file("byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_encoder(name, keeps_space=True), TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []

        def close() -> pa.RecordBatch:
            rules, lengths, symbols = compress(np.frombuffer(b"".join(data for _, data in held), "<u4"))
            row = {"part": part, "shard": shard, "doc_ids": [doc for doc, _ in held],
                   "doc_tokens": [len(data) // 4 for _, data in held], "rules": rules.tobytes(),
                   "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_tokens", pa.list_(pa.int64())), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
                ("symbols", pa.binary())]))

        size = 0
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in batches_of_text(texts):
                for doc, data in zip(ids[a:b], encoder.encode(texts[a:b])):
                    held.append((doc, data + b"\0\0\0\0"))
                    size += len(data) // 4 + 1
                    if size >= shard_tokens:
                        yield close()
                        held, size, shard = [], 0, shard + 1
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, ARCHIVE_SCHEMA).write.option(
        "compression", "zstd").parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a token archive: the ids before
    it in the whole archive, and its own ids (binary, with the end id)."""
    shards = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row per shard of about a million tokens.
    starts = sizes.select("part", "shard", (F.sum("n").over(Window.orderBy("part", "shard")) - F.col("n")).alias("before"))

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
            data = unfold(rules, np.frombuffer(row["symbols"], "<u4")).tobytes()
            ends = np.cumsum([0, *row["doc_tokens"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["before"]),
                 pa.array([data[a * 4:b * 4] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())],
                ["doc_id", "start", "ids"])

    # The starts are small; joined this way, the archive itself isn't shuffled.
    return map_batches(shards.join(bounded_broadcast(starts), ["part", "shard"]), "doc_id long, start long, ids binary", decode)


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token archive on shared storage and list what
    it holds: ``doc_id, start, n_tokens, ids_crc32``."""
    checkpoint_folder(spark)
    path = fresh_path(spark, "token-archive")
    write_token_archive(load_table(spark, tables_dir, "documents"), path)
    return read_token_archive(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
