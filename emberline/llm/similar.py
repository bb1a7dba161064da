"""Sets with a high Jaccard similarity, found through shared MinHash bands and
confirmed on the full sets.

Three steps keep the work near the size of the input, however large a group of
near copies grows:

1. Items that share a band and have alike sketches are chained, and the chains
   are closed into candidate groups. Without the sketches, items that share a
   band by chance would chain most items into one group.
2. The sets of items in candidate groups are compared exactly, in blocks of a
   bounded size: a group that fits one block is one task's work, a larger one
   is dealt over all pairs of its blocks. A block returns at most one row per
   item (which local group it belongs to), never the pairs.
3. The block results are joined by distributed union-find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.components import connected_components
from emberline.sources.tables import WorkingTables

# Bounds of one block: items, and elements of all their sets.
BLOCK_ITEMS = 512
BLOCK_ELEMENTS = 1_000_000
# The share of equal two-bit numbers from which sketches are alike. Sets at
# similarity 0.75 have 0.81 on average, and less than this once in 10 million
# pairs at 96 numbers; sets at 0.1 have 0.33.
ALIKE = 0.6
# Rows whose sketches are compared at once, besides those of a last open group.
SKETCH_ROWS = 16_384
# Turns in which the bands are done.
BAND_TURNS = 4
# Columns of the incidence matrix multiplied at once.
MATRIX_COLUMNS = 4096


def signatures(values: np.ndarray, bounds: np.ndarray, bands: int, rows: int,
               coordinate: Callable[[np.ndarray, int], np.ndarray], sketch: np.ndarray | None = None) -> np.ndarray:
    """Band keys (sets x bands, 64-bit) of non-empty sets. ``coordinate(values, k)``
    is the k-th hash of every element; its minimum over a set is the set's k-th
    signature coordinate. ``rows`` coordinates make a band. ``sketch`` (sets x
    coordinates, 8-bit) receives the lowest two bits of each."""
    from emberline.llm.textarrays import mix64

    keys = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        key = np.full(len(bounds) - 1, band + 1, np.uint64)
        for k in range(band * rows, band * rows + rows):
            least = np.minimum.reduceat(coordinate(values, k), bounds[:-1])
            if sketch is not None:
                sketch[:, k] = least & np.uint32(3)
            key = mix64(key ^ least.astype(np.uint64))
            key += np.uint64(k)
        keys[:, band] = key
    return keys.view(np.int64)


def similar_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its group, where groups are
    the connected components of links with Jaccard similarity of at least
    ``percent``/100. Sets are arrays of distinct values."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    if n == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        linked = 100 * shared >= percent * (sizes.sum() - shared)
        return np.array([0, 0 if linked else 1])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    owner = np.repeat(np.arange(n), sizes)[order][often]
    column = column[often]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    shared = np.zeros((n, n))
    width = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, width, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [at, at + MATRIX_COLUMNS])
        part = np.zeros((n, min(MATRIX_COLUMNS, width - at)), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        shared += part @ part.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    return first_of_component(linked)


def first_of_component(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the first row connected to it."""
    group = np.full(len(linked), -1)
    for i in range(len(linked)):
        if group[i] < 0:
            front = np.array([i])
            group[i] = i
            while len(front):
                reached = linked[front].any(axis=0) & (group < 0)
                group[reached] = i
                front = np.flatnonzero(reached)
    return group


def block_tiles(item: str) -> F.Column:
    """The tiles of an item whose group is dealt over ``blocks`` (a column) blocks."""
    own = F.pmod(F.xxhash64(F.col(item)), F.col("blocks")).cast("int")
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own),
                        lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    return F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(pairs)


def deal_blocks(members: DataFrame, group: str, item: str, size: str,
                block_items: int = BLOCK_ITEMS, block_elements: int = BLOCK_ELEMENTS) -> DataFrame:
    """``members`` with ``tiles``: the blocks of their group in which an item is
    compared. A group within the bounds has one; otherwise items are dealt over
    blocks by hash, and every two blocks make a tile."""
    totals = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("total"))
    blocks = totals.where("n > 1").select(group, F.greatest(
        F.lit(1), F.ceil(F.col("n") / (2 * block_items)), F.ceil(F.col("total") / (2 * block_elements))
    ).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 1, F.col("blocks") * 2).otherwise(1))
    return members.join(blocks, group).withColumn("tiles", block_tiles(item)).drop("blocks")


def pack_sketches(sketches: np.ndarray) -> np.ndarray:
    """Two-bit numbers (sets x coordinates, a multiple of 32) as 64-bit words."""
    words = sketches.reshape(len(sketches), -1, 32).astype(np.uint64) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(words, axis=2)


def alike_within(runs: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """For each row the first row that links reach. Rows are linked when they are
    in the same run of equal ``runs`` and at least ``ALIKE`` of their packed
    sketches' numbers are equal."""
    n = len(runs)
    stops = np.append(np.flatnonzero(runs[1:] != runs[:-1]) + 1, n)
    end = np.repeat(stops, np.diff(stops, prepend=0))
    first, rows, pairs = np.arange(n), np.arange(n), [np.empty((2, 0), np.int64)]
    most = (1 - ALIKE) * 32 * sketches.shape[1]
    for step in range(1, n):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        other = sketches[rows] ^ sketches[rows + step]
        other = (other | other >> np.uint64(1)) & np.uint64(0x5555555555555555)
        alike = rows[np.bitwise_count(other).sum(axis=1) <= most]
        pairs.append(np.stack([alike, alike + step]))
    a, b = np.concatenate(pairs, axis=1)
    while (first[a] != first[b]).any():
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, first[a], least)
        np.minimum.at(first, first[b], least)
        first = first[first]
    return first


def alike_links(items: DataFrame) -> DataFrame:
    """``item, lead``: links that connect the items (``item``, ``bands``, ``sketch``)
    of each band whose sketches are alike. A band's items only pass through one
    task by their ids; they are compared in blocks of a bounded size."""
    keyed = items.select("item", F.posexplode("bands").alias("number", "key")).select(
        "item", (F.shiftleft(F.col("number").cast("long"), 32) + F.col("key")).alias("band"))
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band"))).where("n > 1")
    dealt = shared.withColumn("blocks", F.when(F.col("n") > 2 * BLOCK_ITEMS, F.ceil(F.col("n") / (2 * BLOCK_ITEMS)) * 2).otherwise(1).cast("int"))
    dealt = dealt.select("item", "band", F.explode(block_tiles("item")).alias("tile")).select(
        "item", F.xxhash64("band", "tile").alias("run")).join(items.select("item", "sketch"), "item")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            runs, ids = table.column("run").to_numpy(), table.column("item").to_numpy()
            # The last run may go on in the next batch.
            stop = len(runs) if last else int(np.searchsorted(runs, runs[-1]))
            held[:] = table.slice(stop).to_batches()
            if stop:
                data = np.frombuffer(b"".join(table.column("sketch").slice(0, stop).to_pylist()), np.uint64)
                first = alike_within(runs[:stop], data.reshape(stop, -1))
                other = first != np.arange(stop)
                yield pa.RecordBatch.from_arrays([pa.array(ids[:stop][other]), pa.array(ids[first[other]])], ["item", "lead"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SKETCH_ROWS:
                yield from links(False)
        if held:
            yield from links(True)

    return dealt.repartition("run").sortWithinPartitions("run").mapInArrow(work, "item long, lead long")


def links_by_turns(items: DataFrame, tables: WorkingTables) -> DataFrame:
    """The links of ``alike_links``, by some bands at a time, so that the rows of all
    bands are never on disk together."""
    def some_bands(turn: int) -> DataFrame:
        width = F.ceil(F.size("bands") / BAND_TURNS).cast("int")
        return items.select("item", "sketch", F.slice("bands", turn * width + 1, width).alias("bands"))

    return reduce(DataFrame.unionByName, [tables.keep(alike_links(some_bands(turn)).distinct()) for turn in range(BAND_TURNS)])


def similar_components(items: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                       tables: WorkingTables, read_sets: Callable[[list[bytes]], list[np.ndarray]] | None = None) -> DataFrame:
    """``node, component`` for every item linked to another: the component is the
    smallest item that links of Jaccard similarity >= ``percent``/100 reach.

    ``items`` has ``item`` (integer), ``size`` (elements), ``bands`` (32-bit keys)
    and the packed ``sketch`` that ``signatures`` gives; it is read several times,
    so pass a saved table. ``sets_of`` adds ``elements`` (binary: distinct unsigned 64-bit hashes) to the rows it gets,
    which have ``item``, ``component`` and ``tiles``.
    With ``read_sets``, ``elements`` may be anything shorter from which it makes
    the arrays of distinct values.
    """
    grouped = connected_components(links_by_turns(items, tables)).withColumnRenamed("node", "item")
    members = deal_blocks(items.select("item", "size").join(grouped, "item"), "component", "item", "size")
    tiled = sets_of(members.select("item", "component", "tiles")).select(
        "item", "component", F.explode("tiles").alias("tile"), "elements")

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("item").to_numpy()
        order = np.argsort(ids)
        elements = table.column("elements").to_pylist()
        sets = read_sets(elements) if read_sets else [np.frombuffer(x, np.uint64) for x in elements]
        first = similar_within([sets[i] for i in order], percent)
        ids = ids[order]
        other = first != np.arange(len(first))
        return pa.table({"item": ids[other], "lead": ids[first[other]]})

    return connected_components(tiled.groupBy("component", "tile").applyInArrow(link, "item long, lead long"))


def map_batches(rows: DataFrame, schema: str | StructType, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch)

    return rows.mapInArrow(run, schema)
