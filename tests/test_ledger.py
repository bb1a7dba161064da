"""A ledger built lot by lot against one built at once. All lines are made up."""

import json
import os
import random

from emberline.plans.jobs import sales_ledger_job
from emberline.plans.ledger import add_sales, read_ledger, read_quarantine, read_review


def made_up_lines(n: int) -> list[str]:
    rng = random.Random(n)
    out = []
    for _ in range(n):
        record = {"transactionId": rng.choice([None, *range(0, 300)]), "itemName": rng.choice(["é", "a", None]), "amountPaid": rng.choice([1, 1.0, 2.5])}
        if rng.random() < 0.8:  # mostly consistent
            record |= {"itemName": "a", "amountPaid": float((record["transactionId"] or 0) % 7)}
        out.append(rng.choice(["", " ", "{", json.dumps(record) + "}"]) if rng.random() < 0.05 else json.dumps(record))
    return out


def table(df):
    return sorted(map(str, df.collect()))


def test_lots_give_the_ledger_of_all_lines(spark, scratch):
    lines = made_up_lines(900)
    frame = lambda part: spark.createDataFrame([(x,) for x in part], "value string")
    lots, store = [lines[::3], lines[1::3], lines[2::3]], scratch("store")
    for lot in lots:
        add_sales(frame(lot), store, 50)
    whole = sales_ledger_job(frame(lines), scratch("whole"))
    want = {name: spark.read.parquet(whole[name]) for name in ("ledger", "review", "quarantine")}
    assert table(read_ledger(spark, store)) == table(want["ledger"]) != []
    assert set(table(read_review(spark, store))) == set(table(want["review"])) != set()
    assert table(read_quarantine(spark, store)) == table(want["quarantine"]) != []
    add_sales(frame(lots[0]), store, 50)
    assert table(read_ledger(spark, store)) == table(want["ledger"])


def test_only_touched_parts_are_written_and_a_cut_run_leaves_no_trace(spark, scratch):
    store = scratch("store")
    frame = lambda *rows: spark.createDataFrame([(json.dumps({"transactionId": t, "amountPaid": a}),) for t, a in rows], "value string")
    assert sorted(add_sales(frame((1, 1), (12, 1), (25, 1)), store, 10)) == [0, 1, 2]
    assert add_sales(frame((13, 1), (12, 9)), store, 10) == [1]
    versions = {p: len(os.listdir(f"{store}/records/part={p}")) for p in range(3)}
    assert versions == {0: 1, 1: 2, 2: 1}
    # What a run leaves behind that ended before its commit.
    spark.createDataFrame([(1, None, None, None, 7.0, True)], "transactionId long, customerId long, itemId long, itemName string, "
                          "amountPaid double, agrees boolean").write.parquet(f"{store}/records/part=0/version=000000003-cut")
    assert sorted((r.transactionId, r.amountPaid) for r in read_ledger(spark, store).collect()) == [(1, 1.0), (13, 1.0), (25, 1.0)]
    assert sorted(r.amountPaid for r in read_review(spark, store).collect()) == [1.0, 9.0]


def test_a_value_of_another_type_is_null(spark, scratch):
    store = scratch("store")
    add_sales(spark.createDataFrame([('{"transactionId":1,"amountPaid":"n/a","itemName":"x"}',)], "value string"), store)
    assert [tuple(r) for r in read_ledger(spark, store).collect()] == [(1, None, None, "x", None)]
    assert read_quarantine(spark, store).count() == 0


def test_lots_without_lines(spark, scratch):
    store = scratch("store")
    assert read_ledger(spark, store).count() == 0
    assert add_sales(spark.createDataFrame([], "value string"), store) == []
    assert (read_ledger(spark, store).count(), read_review(spark, store).count(), read_quarantine(spark, store).count()) == (0, 0, 0)
