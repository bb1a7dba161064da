"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.prefix import running_totals
from emberline.llm.similar import map_batches
from emberline.llm.storage import saved
from emberline.llm.tokens import batches_of_text, vocabulary_file, word_encoder
from emberline.sources import load_table

SEQUENCE_TOKENS = 2048

# A pattern: (how many sequences look like this, [(length, pieces of that length), ...]).
Pattern = tuple[int, list[tuple[int, int]]]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take out of ``counts`` (pieces by length) the sequences that some best
    packing is known to contain, by Martello and Toth's dominance criterion.

    For a piece, a small set of partners dominates every other choice when
    nothing else fits beside it; when one partner fills the sequence exactly; or
    when only one partner can fit at all, and it is the longest that does. Such
    sequences are fixed, which may let the criterion apply to further pieces.
    """
    fixed: list[Pattern] = []
    lengths = sorted(counts)
    changed = True
    while changed:
        changed = False
        for length in reversed(list(lengths)):
            if not counts[length]:
                continue
            room = capacity - length
            others = [n for n in lengths if counts[n] - (n == length) > 0]
            if not others or others[0] > room:
                fixed.append((counts[length], [(length, 1)]))
                counts[length] = 0
                changed = True
                continue
            smallest = others[0]
            second = smallest if counts[smallest] - (smallest == length) > 1 else (others[1] if len(others) > 1 else capacity)
            at = bisect_left(others, room + 1) - 1
            partner = others[at]
            if partner != room and smallest + second <= room:
                continue
            if partner == length:
                times, items = counts[length] // 2, [(length, 2)]
            else:
                times, items = min(counts[length], counts[partner]), [(length, 1), (partner, 1)]
            for n, k in items:
                counts[n] -= k * times
            fixed.append((times, items))
            changed = True
        lengths = [n for n in lengths if counts[n]]
    return fixed


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces, longest first, each into the fullest sequence that still has
    room. Sequences with equal contents are handled together, so the work
    depends on the number of distinct lengths and not on the number of pieces."""
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def add(room: int, pattern: Pattern) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        open_by_room[room].append(pattern)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                number, items = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(at)
            else:
                room, number, items = capacity, left, []
            each = room // length
            full = min(number, left // each)
            if full:
                add(room - full // full * each * length, (full, [*items, (length, each)]))
                left -= full * each
            if number > full:
                rest = number - full
                if left and left < each:
                    add(room - left * length, (1, [*items, (length, left)]))
                    rest, left = rest - 1, 0
                if rest and items:
                    add(room, (rest, items))
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def pack_lengths(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Sequences of at most ``capacity`` tokens for pieces counted by length."""
    left = dict(counts)
    fixed = fix_dominating(left, capacity)
    return fixed + best_fit({n: k for n, k in left.items() if k}, capacity)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows ``length, first, each, sequence, offset``, sorted: the pieces of that
    length from number ``first`` on go, ``each`` to a sequence, one after another
    from ``offset`` on, into the sequences from ``sequence`` on."""
    rows, used, sequence = [], {}, 0
    for number, items in patterns:
        offset = 0
        for length, each in items:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * number
            offset += length * each
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's token ids
    (with the end id 0), cut every ``capacity`` ids."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder, size = word_encoder(vocabulary, keeps_space=False), capacity * 4
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
        for a, b in batches_of_text(texts):
            rows = []
            for doc, data in zip(ids[a:b], encoder.encode(texts[a:b])):
                data += b"\0\0\0\0"
                rows += [(doc, at // size, at // 4, min(size, len(data) - at) // 4, zlib.crc32(data[at:at + size]))
                         for at in range(0, len(data), size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                       "doc_id long, piece int, start long, length long, ids_crc32 long", work)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, using
    few sequences.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. A document is its token ids and an end id 0; only one longer than a
    sequence is cut. Pieces are counted by length. Those counts (at most
    ``capacity`` numbers, whatever the table's size) decide the contents of all
    sequences: first the ones that provably belong to a best packing, then
    best fit for the rest. Pieces of a length are then numbered across the
    cluster and take their places by number.

    A NULL or empty text is its end id alone. Repeated rows are packed each.
    """
    path = vocabulary or vocabulary_file("word_bpe_49k.json")
    pieces = saved(document_pieces(docs, path, capacity))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(pack_lengths(counts, capacity))
    lengths = sorted(counts)
    earlier = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    first = np.zeros(capacity + 1, np.int64)
    for length, number in earlier.items():
        first[length] = number
    keys = first[places[:, 0]] + places[:, 1]

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        number = batch.column("row_number").to_numpy()
        length = batch.column("length").to_numpy()
        row = places[np.searchsorted(keys, number, "right") - 1]
        own = number - first[length] - row[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(row[:, 3] + own // row[:, 2]), pa.array(row[:, 4] + own % row[:, 2] * length)],
            [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = running_totals(pieces, ["length", "doc_id", "piece", "ids_crc32"], [])
    return map_batches(numbered, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long", place)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(load_table(spark, tables_dir, "documents"))
