"""A stored table against the exports that it follows. All rows are made up."""

from __future__ import annotations

import os
import random

from emberline.plans.refresh import read_table, update_table

SCHEMA = "id string, `odd name` double, note string"


def made_up_export(seed: int) -> dict[str, tuple]:
    rng = random.Random(seed)
    return {f"r{i}": (rng.choice([None, 1.0, 2.0]), rng.choice([None, "", "a", "A"])) for i in range(200) if rng.random() < 0.8}


def test_table_follows_its_exports(spark, scratch):
    store, before = scratch("store"), {}
    for seed in (1, 2, 2, 3):
        now = made_up_export(seed)
        export = spark.createDataFrame([(k, *v) for k, v in now.items()], SCHEMA)
        changes = {tuple(r) for r in update_table(export, store, "id", 16).collect()}
        want = {(k, "added", None) for k in now.keys() - before.keys()} | {(k, "removed", None) for k in before.keys() - now.keys()}
        for k in now.keys() & before.keys():
            names = [n for n, a, b in zip(("odd name", "note"), before[k], now[k]) if a != b]
            want |= {(k, "changed", ",".join(names))} if names else set()
        assert changes == want
        assert {r[0]: tuple(r[1:3]) for r in read_table(spark, store, export.schema).collect()} == now
        before = now


def test_only_parts_with_a_difference_are_written(spark, scratch):
    store = scratch("store")
    export = lambda n: spark.createDataFrame([(str(i), float(i == n), None) for i in range(300)], SCHEMA)
    update_table(export(-1), store, "id", 8)
    assert [tuple(r) for r in update_table(export(5), store, "id", 8).collect()] == [("5", "changed", "odd name")]
    versions = [len([v for v in os.listdir(os.path.join(store, "records", p)) if v.startswith("version=")])
                for p in os.listdir(os.path.join(store, "records")) if p.startswith("part=")]
    assert sorted(versions) == [1] * 7 + [2]
    assert update_table(export(5).limit(0), store, "id", 8).count() == 300
    assert read_table(spark, store, export(5).schema).count() == 0


def test_records_are_written_by_the_tasks_that_read_them(spark, scratch):
    """No task gathers a part, so storing an export moves no records."""
    store = scratch("store")
    update_table(spark.range(0, 3000, 1, 3).selectExpr("cast(id AS string) id", "'x' AS note"), store, "id", 2)
    files = [f for _, _, names in os.walk(os.path.join(store, "records")) for f in names if f.endswith(".parquet")]
    assert len(files) == 3 * 2
