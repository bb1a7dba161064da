"""Questions about sales records.

Input: the records of ``emberline.sources.parse_purchase_lines`` (or
``read_json_lines``): ``transactionId, customerId, itemId, itemName,
amountPaid``. Item names are compared as written after JSON escapes are
decoded (case, surrounding spaces and accent encoding matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.ranking import top_k_per_group
from emberline.operators.relational import sort_spread, top_k


def sales_total(records: DataFrame, scale: int | None = None) -> DataFrame:
    """One row: ``total_paid``, the sum of amountPaid (NULLs skipped, NULL
    when no record has an amount). As a DOUBLE sum the last digits depend on
    addition order; with ``scale`` each amount is rounded half up to that
    many decimal places and summed exactly as a decimal."""
    if scale is None:
        return records.agg(F.sum("amountPaid").alias("total_paid"))
    exact = F.round(F.col("amountPaid").cast("decimal(38,18)"), scale)
    return records.agg(F.sum(exact).cast(f"decimal(28,{scale})").alias("total_paid"))


def sales_total_cents(exact_records: DataFrame) -> DataFrame:
    """One row: the exact total in cents as DECIMAL(28,2). Expects records
    parsed with ``exact_amount=True`` so amounts are decimals from their
    literal text, rounded half up to 2 places before summing."""
    cents = F.round(F.col("amountPaid"), 2)
    return exact_records.agg(F.sum(cents).cast("decimal(28,2)").alias("total_paid"))


def sales_by_item_name(records: DataFrame) -> DataFrame:
    """Customer and item of every record, ordered by item name (byte order,
    NULL first). Customer and transaction only break ties, which spreads a
    very popular item over several sort partitions."""
    ordered = sort_spread(records, [F.asc_nulls_first("itemName")],
                          [F.asc_nulls_first("customerId"), F.asc_nulls_first("transactionId")])
    return ordered.select("customerId", "itemName")


def sales_by_customer(records: DataFrame) -> DataFrame:
    """Per customer (NULL one group): records and total amount paid."""
    return records.groupBy("customerId").agg(F.count(F.lit(1)).alias("purchases"),
                                             F.sum("amountPaid").alias("total_paid"))


def sales_by_item_total(records: DataFrame) -> DataFrame:
    """Per item name as written (NULL one group): records and total paid."""
    return records.groupBy("itemName").agg(F.count(F.lit(1)).alias("purchases"),
                                           F.sum("amountPaid").alias("total_paid"))


def top_customers(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest total paid; ties by smaller id.
    Customers without any amount are left out. Totals are added up as decimals,
    so that equal sums tie whatever order they are added in."""
    totals = (records.filter(F.col("customerId").isNotNull())
              .groupBy("customerId").agg(F.sum(F.col("amountPaid").cast("decimal(28,10)")).alias("total_paid"))
              .filter(F.col("total_paid").isNotNull()))
    best = top_k(totals, [F.desc("total_paid"), F.asc("customerId")], k)
    return best.withColumn("total_paid", F.col("total_paid").cast("double"))


def duplicate_transactions(records: DataFrame) -> DataFrame:
    """Transaction ids in more than one record, with the number of records
    and of distinct non-NULL amounts among them."""
    return (records.filter(F.col("transactionId").isNotNull())
            .groupBy("transactionId")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("amountPaid").alias("amounts"))
            .filter(F.col("records") > 1))


def sales_refunds(records: DataFrame) -> DataFrame:
    """Per item name with at least one refund (a negative amount): refund
    records, total refunded (negative) and net amount paid over all its
    records."""
    refund = F.col("amountPaid") < 0
    return (records.groupBy("itemName")
            .agg(F.count(F.when(refund, 1)).alias("refunds"),
                 F.sum(F.when(refund, F.col("amountPaid"))).alias("refunded"),
                 F.sum("amountPaid").alias("net_paid"))
            .filter(F.col("refunds") > 0))


def items_bought_together(records: DataFrame, k: int = 10) -> DataFrame:
    """For every item the ``k`` other items that most of its customers bought too:
    ``itemId, rank, otherItemId, customers``; ties by smaller other item.

    Each customer and item counts once, however often it was bought. Pairs are
    counted per task before the shuffle, one way round; a customer adds at most
    one row per pair of items, which is also what the counts themselves need.
    """
    bought = records.select("customerId", "itemId").dropna().distinct()
    other = bought.select("customerId", F.col("itemId").alias("otherItemId"))
    pairs = (bought.join(other, "customerId").filter("itemId < otherItemId")
             .groupBy("itemId", "otherItemId").agg(F.count(F.lit(1)).alias("customers")))
    both = pairs.select(F.explode(F.array(F.struct("itemId", "otherItemId", "customers"), F.struct(
        F.col("otherItemId").alias("itemId"), F.col("itemId").alias("otherItemId"), "customers"))).alias("p")).select("p.*")
    return (top_k_per_group(both, ["itemId"], [F.desc("customers"), F.asc("otherItemId")], k)
            .select("itemId", F.col("rank").cast("int").alias("rank"), "otherItemId", "customers"))


def transaction_agreement(records: DataFrame) -> DataFrame:
    """``transactionId, record, agree`` per transaction: whether all its records
    are equal in every field (NULL equalling NULL), and one of them."""
    record = F.struct(*[F.col(c) for c in records.columns])
    return (records.filter("transactionId IS NOT NULL").groupBy("transactionId")
            .agg(F.min(record).alias("record"), F.max(record).alias("last"))
            .select("transactionId", "record", F.col("record").eqNullSafe(F.col("last")).alias("agree")))


# DuckDB statements over the ``purchase_json`` table, used as oracles. A line
# that is not valid JSON, or not an object, is a record of NULLs.
DUCKDB_RECORDS = """
WITH lines AS (
  SELECT value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM purchase_json WHERE value <> ''
), records AS (
  SELECT TRY_CAST(j->>'$.transactionId' AS BIGINT) AS transactionId,
         TRY_CAST(j->>'$.customerId' AS BIGINT) AS customerId,
         TRY_CAST(j->>'$.itemId' AS BIGINT) AS itemId,
         j->>'$.itemName' AS itemName,
         TRY_CAST(j->>'$.amountPaid' AS DOUBLE) AS amountPaid,
         TRY_CAST(j->>'$.amountPaid' AS DECIMAL(38,10)) AS amountExact
  FROM lines
)
"""

SALES_TOTAL_SQL = DUCKDB_RECORDS + "SELECT sum(amountPaid) AS total_paid FROM records"
SALES_TOTAL_CENTS_SQL = DUCKDB_RECORDS + (
    "SELECT CAST(sum(round(amountExact, 2)) AS DECIMAL(28,2)) AS total_paid FROM records")
SALES_BY_ITEM_NAME_SQL = DUCKDB_RECORDS + (
    "SELECT customerId, itemName FROM records "
    "ORDER BY itemName NULLS FIRST, customerId NULLS FIRST, transactionId NULLS FIRST")
SALES_BY_CUSTOMER_SQL = DUCKDB_RECORDS + (
    "SELECT customerId, count(*) AS purchases, sum(amountPaid) AS total_paid FROM records GROUP BY customerId")
SALES_BY_ITEM_TOTAL_SQL = DUCKDB_RECORDS + (
    "SELECT itemName, count(*) AS purchases, sum(amountPaid) AS total_paid FROM records GROUP BY itemName")
TOP_CUSTOMERS_SQL = DUCKDB_RECORDS + """
SELECT customerId, sum(amountPaid) AS total_paid FROM records
WHERE customerId IS NOT NULL GROUP BY customerId HAVING sum(amountPaid) IS NOT NULL
ORDER BY total_paid DESC, customerId LIMIT 20
"""
DUPLICATE_TRANSACTIONS_SQL = DUCKDB_RECORDS + """
SELECT transactionId, count(*) AS records, count(DISTINCT amountPaid) AS amounts FROM records
WHERE transactionId IS NOT NULL GROUP BY transactionId HAVING count(*) > 1
"""
SALES_JSON_JOB_SQL = SALES_BY_ITEM_NAME_SQL
SALES_JSON_QUARANTINE_SQL = """
SELECT value FROM purchase_json
WHERE value <> ''
  AND NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""
SALES_REFUNDS_SQL = DUCKDB_RECORDS + """
SELECT itemName, count(*) FILTER (WHERE amountPaid < 0) AS refunds,
       sum(amountPaid) FILTER (WHERE amountPaid < 0) AS refunded, sum(amountPaid) AS net_paid
FROM records GROUP BY itemName HAVING count(*) FILTER (WHERE amountPaid < 0) > 0
"""
ITEMS_BOUGHT_TOGETHER_SQL = DUCKDB_RECORDS + """
, bought AS (SELECT DISTINCT customerId, itemId FROM records WHERE customerId IS NOT NULL AND itemId IS NOT NULL)
SELECT itemId, CAST(rank AS INTEGER) AS rank, otherItemId, customers FROM (
  SELECT *, row_number() OVER (PARTITION BY itemId ORDER BY customers DESC, otherItemId) AS rank FROM (
    SELECT a.itemId, b.itemId AS otherItemId, count(*) AS customers
    FROM bought a JOIN bought b ON a.customerId = b.customerId AND a.itemId <> b.itemId GROUP BY 1, 2))
WHERE rank <= 10
"""
SALES_LEDGER_SQL = DUCKDB_RECORDS + """
SELECT transactionId, any_value(r.customerId) AS customerId, any_value(r.itemId) AS itemId,
       any_value(r.itemName) AS itemName, any_value(r.amountPaid) AS amountPaid
FROM (SELECT DISTINCT transactionId, customerId, itemId, itemName, amountPaid FROM records) r
WHERE transactionId IS NOT NULL GROUP BY transactionId HAVING count(*) = 1
"""
