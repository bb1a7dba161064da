import decimal

import pytest

from emberline.plans import sales
from emberline.sources.json import PURCHASE_SCHEMA, parse_purchase_lines, split_json_lines

# made-up sales lines, including a truncated one and a blank one
LINES = [
    '{"transactionId":1,"customerId":7,"itemId":3,"itemName":"anvil","amountPaid":10.25}',
    '{"transactionId":2,"customerId":8,"itemId":4,"itemName":"Zither","amountPaid":20.5}',
    '{"transactionId":3,"customerId":7,"itemId":5,"itemName":"Bell"}',
    '{"transactionId":4,"customerId":9,"itemId":6,"amountPaid":4}',
    '{"transactionId":4,"customerId":9,"itemId":6,"amountPaid":4.005}',
    '{"transactionId":5,"customerId":9,"itemId"',
    '',
    '{"transactionId":6,"customerId":9} trailing',
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_records_from_lines(lines):
    recs = parse_purchase_lines(lines)
    assert recs.count() == 7
    assert recs.filter("transactionId IS NULL AND customerId IS NULL").count() == 2


def test_sales_total_and_cents(lines):
    assert sales.sales_total(parse_purchase_lines(lines)).first().total_paid == pytest.approx(38.755)
    cents = sales.sales_total_cents(parse_purchase_lines(lines, exact_amount=True)).first().total_paid
    assert cents == decimal.Decimal("38.76")  # 4.005 rounds half up to 4.01


def test_sales_by_item_name_byte_order(lines):
    got = [(r.customerId, r.itemName) for r in sales.sales_by_item_name(parse_purchase_lines(lines)).collect()]
    assert got[:4] == [(None, None), (None, None), (9, None), (9, None)]
    assert [n for _, n in got if n is not None] == ["Bell", "Zither", "anvil"]


def test_duplicates_and_top_customers(lines):
    recs = parse_purchase_lines(lines)
    dup = [tuple(r) for r in sales.duplicate_transactions(recs).collect()]
    assert dup == [(4, 2, 2)]
    top = [tuple(r) for r in sales.top_customers(recs, k=2).collect()]
    assert top[0] == (8, 20.5)
    assert top[1][0] == 7


def test_quarantine_keeps_every_line(lines):
    records, bad = split_json_lines(lines, PURCHASE_SCHEMA)
    assert sorted(r.value for r in bad.collect()) == ['{"transactionId":5,"customerId":9,"itemId"',
                                                       '{"transactionId":6,"customerId":9} trailing']
    assert records.count() + bad.count() == 7


def test_sales_total_with_scale_is_exact(spark):
    # made-up amounts whose double sum is not exact
    recs = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], "amountPaid double")
    assert sales.sales_total(recs).first().total_paid != 0.6
    exact = sales.sales_total(recs, scale=2).first().total_paid
    assert exact == decimal.Decimal("0.60")


def test_equal_totals_tie_whatever_the_order_of_payments(spark):
    rows = [(2, 0.1), (2, 0.2), (2, 0.3), (1, 0.6), (3, 0.5)]
    best = sales.top_customers(spark.createDataFrame(rows, "customerId long, amountPaid double"), 2)
    assert [tuple(r) for r in best.collect()] == [(1, 0.6), (2, 0.6)]


def test_ledger_sets_contradictions_and_unreadable_lines_aside(spark, scratch):
    from emberline.plans.jobs import sales_ledger_job
    # Made-up lines: a repeat, a contradiction, a record without a transaction, damaged text.
    lines = ['{"transactionId":1,"customerId":5,"amountPaid":2}', '{"amountPaid":2.0, "customerId":5.0,"transactionId":1}',
             '{"transactionId":2,"itemName":"a"}', '{"transactionId":2,"itemName":"A"}', '{"customerId":7}', '{"transactionId":3}}', "", " "]
    out = sales_ledger_job(spark.createDataFrame([(x,) for x in lines], "value string"), scratch("ledger"))
    assert [tuple(r) for r in spark.read.parquet(out["ledger"]).collect()] == [(1, 5, None, None, 2.0)]
    assert sorted(str(r.transactionId) for r in spark.read.parquet(out["review"]).collect()) == ["2", "2", "None"]
    assert sorted(r.value for r in spark.read.parquet(out["quarantine"]).collect()) == [" ", '{"transactionId":3}}']
