"""Near-duplicate embeddings by quantised products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.components import connected_components
from emberline.llm.similar import first_of_component
from emberline.llm.storage import saved
from emberline.sources import load_table

# Vectors in a block; two blocks are compared at once.
BLOCK_VECTORS = 1024
# Pairs recomputed in full precision at once.
EXACT_PAIRS = 1 << 15


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, each with its scale and the length of what
    rounding took away. Floats hold the integers, so that products of up to
    1000 dimensions are exact in single precision."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    error = np.linalg.norm(vectors - whole * scale[:, None], axis=1)
    return whole.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64), scale, error


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """The matrix of pairs (row of ``a``, row of ``b``) with a cosine of at least ``least``.

    With a = qa + ea and b = qb + eb (quantised part and error), the product
    a.b differs from qa.qb by at most |ea| + (1 + |ea|) |eb|. Only pairs that may
    reach ``least`` within that bound are computed again in double precision.
    """
    lengths = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    (qa, sa, ea), (qb, sb, eb) = quantise(a / lengths[0][:, None]), quantise(b / lengths[1][:, None])
    near = (qa @ qb.T) * sa[:, None] * sb[None, :]
    near += ea[:, None] + (1 + ea)[:, None] * eb[None, :] + 1e-9
    linked = near >= least
    rows, columns = np.nonzero(linked)
    for at in range(0, len(rows), EXACT_PAIRS):
        i, j = rows[at:at + EXACT_PAIRS], columns[at:at + EXACT_PAIRS]
        cosine = np.einsum("ij,ij->i", a[i], b[j]) / (lengths[0][i] * lengths[1][j])
        linked[i, j] = cosine >= least
    return linked


def near_embeddings(vectors: DataFrame, least: float = 0.98, block: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when they have the same label and a cosine of at least
    ``least``. ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks it.

    Equal vectors are compared once, with their number. The distinct vectors of a
    label are dealt over blocks, and every two blocks are compared in a task of
    their own, so a label of any size is spread over the cluster. A task returns
    at most one row per vector.

    A vector that is NULL, empty, zero or holds a NULL or non-finite component,
    or has no label, is linked to nothing. So are vectors of different length.
    Other columns are not used.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = saved(rows.withColumn("group", F.when(usable, F.concat_ws(":", F.size("embedding"), "label"))))
    classes = saved(rows.where("group IS NOT NULL").groupBy("group", "embedding").agg(
        F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies")))
    blocks = classes.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = classes.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = dealt.select("group", "own", "item", "copies", "embedding", other.alias("other")).select(
        "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "item", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        own, item = table.column("own").to_numpy(), table.column("item").to_numpy()
        copies = table.column("copies").to_numpy()
        data = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(own), -1)
        linked = np.zeros((len(own), len(own)), bool)
        if len(own) and own.min() != own.max():
            a, b = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
            found = linked_pairs(data[a], data[b], least)
            linked[np.ix_(a, b)], linked[np.ix_(b, a)] = found, found.T
        elif table.column("low")[0] == table.column("high")[0]:
            linked = linked_pairs(data, data, least)
            linked |= linked.T
            np.fill_diagonal(linked, False)
        links = linked @ copies
        some = np.flatnonzero(links)
        return pa.table({"item": item[some], "links": links[some], "lead": item[first_of_component(linked)[some]]})

    found = saved(tiles.groupBy("group", "low", "high").applyInArrow(compare, "item long, links long, lead long"))
    reached = connected_components(found.select("item", "lead")).withColumnRenamed("node", "item")
    counts = found.groupBy("item").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "item", "left").join(reached, "item", "left").select(
        "group", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "item").alias("component"))
    return rows.join(named, ["group", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_embeddings(load_table(spark, tables_dir, "embeddings"))
