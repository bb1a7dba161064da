"""Running totals over a whole table in one global order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from emberline.llm.storage import saved


def running_totals(rows: DataFrame, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``row_number`` (from 0) and ``before_<value>`` (the sum over
    all earlier rows) in ascending ``order``, NULL first.

    Rows are range-partitioned by ``order``, so a heavy key is split as long as
    the order goes on to distinguish its rows. Each task adds up its own rows;
    only one total per partition is added up centrally. ``values`` are integer
    columns without NULL. ``rows`` is read twice (its order is sampled first),
    so pass a saved or cheap table with the few columns needed.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    names = ["row_number", *(f"before_{v}" for v in values)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), [0] * len(names)
        for batch in batches:
            out = [pa.array(np.full(batch.num_rows, part, np.int32))]
            sums = []
            for k, value in enumerate([None, *values]):
                own = np.ones(batch.num_rows, np.int64) if value is None else batch.column(value).to_numpy()
                ends = np.cumsum(own)
                out.append(pa.array(ends - own + so_far[k]))
                sums.append(int(ends[-1]) if len(ends) else 0)
            so_far = [a + b for a, b in zip(so_far, sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *out], [*batch.schema.names, "part", *names])

    schema = StructType(list(rows.schema.fields))
    for name in ["part", *names]:
        schema = schema.add(name, IntegerType() if name == "part" else LongType())
    local = saved(ordered.mapInArrow(add_up, schema))
    totals = local.groupBy("part").agg(F.count(F.lit(1)).alias("t0"), *(
        F.sum(v).alias(f"t{k + 1}") for k, v in enumerate(values))).collect()
    # One row per partition of this job, a number that the session sets.
    starts, so_far = {}, [0] * len(names)
    for total in sorted(totals):
        starts[total[0]] = list(so_far)
        so_far = [a + b for a, b in zip(so_far, total[1:])]
    offsets = rows.sparkSession.createDataFrame(
        [(part, *start) for part, start in starts.items()],
        "part int, " + ", ".join(f"o{k} long" for k in range(len(names))))
    placed = local.join(F.broadcast(offsets), "part")
    return placed.select(*(F.col(f"`{c}`") for c in rows.columns), *(
        (F.col(name) + F.col(f"o{k}")).alias(name) for k, name in enumerate(names)))
