"""Conversations that begin alike, as a tree of shared turns.

Each distinct beginning is a node. Distinct conversations are sorted, so that
the tree's nodes follow each other in preorder, and dealt over shards. A shard
writes its part of the tree as balanced parentheses and reads every node's
numbers from them; nodes that lie in several shards are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.storage import saved
from emberline.operators.relational import bounded_broadcast

# A turn within a path: 16 bytes of hash and 4 bytes with the text's length.
TURN_BYTES = 20
# Turns of a shard, at least; its last conversation may go beyond.
SHARD_TURNS = 1 << 20
# Neighbouring ids whose members are listed together.
ID_BLOCK = 1024
# Positions in a block of the excess array.
EXCESS_BLOCK = 64

_NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing position of each opening parenthesis at ``opens``: the next one
    with a lower excess. Blocks without one are skipped by a tree of their minima."""
    limit = excess[opens] - 1
    blocks = -(-len(excess) // EXCESS_BLOCK)
    size = 1 << max(blocks - 1, 0).bit_length()
    least = np.full(2 * size, np.iinfo(excess.dtype).max)
    least[size:size + blocks] = np.minimum.reduceat(excess, np.arange(0, len(excess), EXCESS_BLOCK))
    for level in range(size.bit_length() - 1, 0, -1):
        a, b = 1 << level, 2 << level
        least[a >> 1:a] = np.minimum(least[a:b:2], least[a + 1:b:2])
    at = opens + 1
    seeking, beyond = np.arange(len(opens)), []
    while len(seeking):
        left_block = at[seeking] % EXCESS_BLOCK == 0
        beyond.append(seeking[left_block])
        seeking = seeking[~left_block]
        seeking = seeking[excess[at[seeking]] > limit[seeking]]
        at[seeking] += 1
    far = np.concatenate([*beyond, np.empty(0, np.int64)])
    node = size + at[far] // EXCESS_BLOCK
    while len(missed := np.flatnonzero(least[node] > limit[far])):
        following = node[missed] + 1
        node[missed] = following // (following & -following)
    while len(inner := np.flatnonzero(node < size)):
        node[inner] = 2 * node[inner] + (least[2 * node[inner]] > limit[far[inner]])
    at[far] = (node - size) * EXCESS_BLOCK
    while len(far := far[excess[at[far]] > limit[far]]):
        at[far] += 1
    return at


def range_minima(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The least of ``values[start:stop]`` for each range, none of them empty."""
    out = np.empty(len(starts), values.dtype)
    level = np.frexp((stops - starts).astype(float))[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        some = np.flatnonzero(level == k)
        out[some] = np.minimum(values[starts[some]], values[stops[some] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns with which both paths begin."""
    size = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    same = (np.frombuffer(a, np.uint8, size) == np.frombuffer(b, np.uint8, size)).reshape(-1, TURN_BYTES).all(axis=1)
    return int(np.argmin(same)) if not same.all() else len(same)


def prefix_keys(path: bytes, turns: int) -> Iterator[bytes]:
    """A key for the beginning of each length from 0 to ``turns``."""
    digest = hashlib.md5()
    yield digest.digest()
    for at in range(0, turns * TURN_BYTES, TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        yield digest.digest()


def shard_nodes(paths: list[bytes], members: np.ndarray, least: np.ndarray, ends: list[str],
                before: int, after: int) -> pa.RecordBatch:
    """The nodes of a run of distinct paths in ascending order.

    ``members``, ``least`` and ``ends`` tell the conversations of each path: their
    number, smallest id and hash. ``before`` and ``after`` are the turns that the
    first path shares with the one before the run and the last with the one after
    it, or -1 if there is none. Nodes within those turns also lie in other shards:
    they have a ``key``, and their numbers leave out what an earlier shard counts.
    """
    turns = np.array([len(p) for p in paths]) // TURN_BYTES
    first = np.cumsum(turns) - turns
    entries = np.frombuffer(b"".join(paths), ">u4").reshape(-1, TURN_BYTES // 4)
    common = np.zeros(len(paths), np.int64)
    same, depth = np.arange(1, len(paths)), 0
    while len(same):
        same = same[(turns[same] > depth) & (turns[same - 1] > depth)]
        same = same[(entries[first[same] + depth] == entries[first[same - 1] + depth]).all(axis=1)]
        depth += 1
        common[same] = depth
    opened = turns - common
    runs = np.empty(2 * len(paths), np.int64)
    runs[::2], runs[1:-1:2], runs[-1] = opened, turns[:-1] - common[1:], turns[-1] + 1
    runs[0] += 1
    step = np.repeat(np.tile(np.array([1, -1], np.int32), len(paths)), runs)
    excess = np.cumsum(step, dtype=np.int32)
    opens = np.flatnonzero(step == 1)
    closes = find_closes(excess, opens)
    number, n = np.arange(len(opens)), len(opens)
    stop = np.cumsum(step == 1)[closes]

    depth = excess[opens].astype(np.int64) - 1
    owner = np.repeat(np.arange(len(paths)), opened)
    characters = np.zeros(n, np.int64)
    characters[1:] = entries[first[owner] + depth[1:] - 1, -1]
    last = np.cumsum(opened)
    within = lambda per_node: np.diff(np.concatenate([[0], np.cumsum(per_node)])[np.stack([number, stop])], axis=0)[0]
    own = np.zeros(n, np.int64)
    own[last] = members
    n_convs = within(own)
    smallest = np.full(n, np.iinfo(np.int64).max)
    smallest[last] = least
    smallest = range_minima(smallest, number, stop)

    leaf = np.zeros(len(step) + 1, np.int64)
    leaf[1:-1] = (step[:-1] == 1) & (step[1:] == -1)
    if after == turns[-1]:
        leaf[opens[-1] + 1] = 0  # the next path goes on from here
    leaf = np.cumsum(leaf)
    fresh = np.ones(n, bool)
    fresh[:before + 1] = False
    saved_tokens = within((n_convs - fresh) * characters)
    ranked = np.sort(depth * n + number)
    parent = ranked[np.searchsorted(ranked, (depth - 1) * n + number)[1:] - 1] % n
    children = np.bincount(parent[fresh[1:]], minlength=n)
    parent = np.concatenate([[0], parent])

    keys, place = [], np.full(n, -1)
    node, spine = last[-1], []
    while len(spine) <= depth[last[-1]]:
        spine.append(node)
        node = parent[node]
    for nodes, path, shared in ((range(before + 1), paths[0], before), (spine[::-1][:after + 1], paths[-1], after)):
        for node, key in zip(nodes, prefix_keys(path, max(shared, 0))):
            if place[node] < 0:
                place[node] = len(keys)
                keys.append(key)
    keys = pa.array(keys, pa.binary())
    known = np.full(n, -1)
    known[last] = np.arange(len(paths))
    top = number == 0
    return pa.RecordBatch.from_arrays([
        keys.take(pa.array(place, mask=place < 0)), keys.take(pa.array(place[parent], mask=top | (place[parent] < 0))),
        pa.array(depth), pa.array(smallest), pa.array(smallest[parent], mask=top | (place[parent] >= 0)), pa.array(n_convs),
        pa.array(children), pa.array(leaf[closes + 1] - leaf[opens]), pa.array(saved_tokens),
        pa.array(ends, pa.string()).take(pa.array(known, mask=known < 0))],
        ["key", "parent_key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"])


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row per turn (``conv_id, turn, role, text``).

    ``turns`` lists role and text in order of ``turn``, NULL first; equal ones in
    order of role and text. A NULL role or text becomes empty. Rows without a
    ``conv_id`` are left out. A conversation is gathered as one row.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path(turns: Column) -> Column:
    """A conversation's turns at a fixed number of bytes each."""
    def entry(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        size = F.char_length(text)
        return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(size), 8, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), entry), ""))


def _classes(conversations: DataFrame) -> DataFrame:
    """``path, members, least, ends`` per distinct conversation. Ids are listed in
    blocks of neighbours before they meet, and hashed in a stream."""
    listed = conversations.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        "path", "block", F.col("ids")[0].alias("least"), F.size("ids").cast("long").alias("members"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        for batch in batches:
            done: list[tuple] = []
            for path, least, members, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "least", "members", "ids"))):
                if current and current[0] == path:
                    digest.update(b"," + ids.encode())
                    current[1] += members
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = [path, members, least], hashlib.sha256(ids.encode())
            if done:
                yield as_batch(done)
        if current:
            yield as_batch([(*current, digest.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [("path", pa.binary()), ("members", pa.int64()), ("least", pa.int64()), ("ends", pa.string())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])

    return listed.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        work, "path binary, members long, least long, ends string")


def _neighbours(classes: DataFrame) -> dict[int, tuple[int, bytes | None]]:
    """Per partition the turns that its first path shares with the path before it
    and its last with the one after it. Two paths a partition are compared, and
    two numbers a partition, a number that the session sets, come back."""
    edges = classes.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("part")
    beside = edges.select("part", "first", "last", F.lag("last").over(order).alias("earlier"), F.lead("first").over(order).alias("later"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([r["part"] for r in rows], pa.int32()),
                pa.array([-1 if r["earlier"] is None else shared_turns(r["earlier"], r["first"]) for r in rows], pa.int32()),
                pa.array([-1 if r["later"] is None else shared_turns(r["last"], r["later"]) for r in rows], pa.int32())],
                ["part", "before", "after"])

    return {r.part: (r.before, r.after) for r in beside.mapInArrow(compare, "part int, before int, after int").collect()}


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id, turns``: an
    array of ``role, text``, as from ``gather_turns``).

    A node of ``depth`` d stands for a sequence of d turns; the root for none. Its
    members are the conversations that begin with it. Returns, per node,

    * ``conv_id``: its smallest member, and ``parent_conv_id``: that of the node one
      turn shorter (NULL for the root);
    * ``n_convs``: its members; ``n_children``: nodes one turn longer;
      ``n_leaves``: nodes below it, or itself, that nothing continues;
    * ``saved_tokens``: characters that needn't be stored or computed again, since
      each node's last text is kept once and not once per member, over all nodes
      from this one on;
    * ``ends_sha256``: the hash of the ascending, comma-joined ids of the members
      that end here.

    NULL or empty ``turns`` end at the root. A NULL role or text is empty. Rows
    without a ``conv_id`` are left out; one that repeats counts each time. Without
    conversations there are no nodes.
    """
    paths = saved(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), _path(F.col("turns")).alias("path")))
    classes = saved(saved(_classes(paths)).repartitionByRange("path").sortWithinPartitions("path").withColumn(
        "part", F.spark_partition_id()))
    neighbours = _neighbours(classes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, before, part = 0, None, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "members", "least", "ends", "part"))):
                if part is None:
                    part = row[4]
                    before = neighbours[part][0]
                if size >= shard_turns:
                    after = shared_turns(held[-1][0], row[0])
                    yield close(held, before, after)
                    held, size, before = [], 0, after
                held.append(row)
                size += len(row[0]) // TURN_BYTES
        if held:
            yield close(held, before, neighbours[part][1])

    def close(held: list[tuple], before: int, after: int) -> pa.RecordBatch:
        path, members, least, ends, _ = zip(*held)
        return shard_nodes(list(path), np.array(members), np.array(least), list(ends), before, after)

    nodes = saved(classes.mapInArrow(work, _NODES))
    total = lambda c: F.sum(c).cast("long").alias(c)
    spine = bounded_broadcast(nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"), F.max("ends_sha256").alias("ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("key IS NULL AND parent_key IS NOT NULL").drop("key", "parent_conv_id").unionByName(
        spine.where("parent_key IS NOT NULL").drop("key")).join(parents, "parent_key")
    root = spine.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    inside = nodes.where("key IS NULL AND parent_key IS NULL")
    return inside.select(columns).unionByName(below.select(columns)).unionByName(root.select(columns)).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
