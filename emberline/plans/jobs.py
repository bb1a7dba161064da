"""End-to-end jobs: read files, answer the questions, write every answer.

Each job takes an input path and an output folder (both on shared storage)
and writes one Parquet folder per answer below the output folder. Outputs
must not exist yet: a job never deletes or replaces data it did not write.
Lost tasks are retried by Spark under its commit protocol, so a failed
executor leaves no partial answer behind.

Where a job answers several questions from one input, the parsed input is
first written once as Parquet and the answers read that table: it cuts the
lineage, so a lost executor re-reads a compact columnar table instead of
re-parsing text, and each answer reads only the columns it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.relational import group_count, top_k
from emberline.plans import auctions, calls, words
from emberline.plans.call_groups import call_timelines
from emberline.plans.sales import sales_by_item_name, transaction_agreement
from emberline.sources.csv import FIRE_CALLS_SCHEMA, read_csv_inferred, read_csv_with_schema
from emberline.sources.json import CORRUPT, read_json_lines, sales_records, split_json_lines
from emberline.sources.text import read_text_lines


def _write(df: DataFrame, out: str, name: str) -> str:
    path = os.path.join(out, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def char_count_job(spark: SparkSession, input_path: str, output: str, threshold: int = 2) -> str:
    """Read every file under ``input_path`` as lines, count words, keep those
    seen at least ``threshold`` times, count characters over the distinct
    kept words and write ``ch, count``. Returns the result folder."""
    lines = read_text_lines(spark, input_path).withColumnRenamed("value", "line")
    return _write(words.char_count(lines, threshold), output, "char_count")


def auction_csv_job(spark: SparkSession, input_path: str, output: str, price: float = 100) -> dict[str, str]:
    """Read bid CSV files (header, inferred types), register them as the view
    ``auction`` and write: the distinct auction count, the min/mean/max rows
    per (auction, item), the bids priced above ``price`` and the per-pair
    table of rows, non-NULL bids and highest price. Returns answer folders.

    The typed bids are written once as Parquet (``bids``) and the view is
    that table, so the CSV text is parsed once rather than per answer."""
    parsed = _write(read_csv_inferred(spark, input_path), output, "bids")
    bids = spark.read.parquet(parsed)
    bids.createOrReplaceTempView("auction")
    pairs = spark.sql(
        "SELECT auctionid, item, count(*) AS count, count(bid) AS BidCount, max(price) AS MaxPrice "
        "FROM auction GROUP BY auctionid, item")
    out = {"bids": parsed, "pairs": _write(pairs.orderBy(*auctions.by_auction()), output, "pairs")}
    # The pair table holds one row per (auction, item): the distinct auction
    # count and the pair-size statistics follow from it without another pass
    # over the bids.
    pair_table = spark.read.parquet(out["pairs"])
    out["auction_count"] = _write(
        pair_table.select("auctionid").distinct().agg(F.count(F.lit(1)).alias("auctions")),
        output, "auction_count")
    out["bid_count_stats"] = _write(
        pair_table.agg(F.min("count").alias("min_count"), F.avg("count").alias("avg_count"),
                       F.max("count").alias("max_count")),
        output, "bid_count_stats")
    out["bids_above_price"] = _write(auctions.bids_above_price(bids, price), output, "bids_above_price")
    return out


def sales_json_job(spark: SparkSession, input_path: str, output: str) -> dict[str, str]:
    """Read JSON-lines sales files with an inferred schema, register them as
    the view ``sales`` and write the total amount paid and the customer and
    item of every record ordered by item name. Returns answer folders.

    The records are written once as Parquet (``records``, lines that are not
    JSON objects keeping their text in ``_corrupt_record``) and the view is
    that table, so the text is parsed once after schema inference."""
    records = read_json_lines(spark, input_path)
    for name, kind in (("customerId", "bigint"), ("itemName", "string"), ("amountPaid", "double"),
                       ("transactionId", "bigint")):
        if name not in records.columns:
            records = records.withColumn(name, F.lit(None).cast(kind))
    records = spark.read.parquet(_write(records, output, "records"))
    records.createOrReplaceTempView("sales")
    total = spark.sql("SELECT sum(amountPaid) AS total_paid FROM sales")
    listing = sales_by_item_name(records)
    return {
        "records": os.path.join(output, "records"),
        "total_paid": _write(total, output, "total_paid"),
        "by_item_name": _write(listing, output, "by_item_name"),
    }


def quarantine_json_files(spark: SparkSession, input_path: str, clean: str, quarantine: str) -> None:
    """Split JSON-lines files into parsed records (Parquet at ``clean``) and
    the exact text of lines that are not JSON objects (text at
    ``quarantine``). The record schema is inferred from the files; blank
    lines go to neither side."""
    inferred = read_json_lines(spark, input_path).schema
    # A table needs a column, also where no line has any key.
    schema = type(inferred)([f for f in inferred.fields if f.name != CORRUPT]) or T.StructType().add(CORRUPT, T.StringType())
    lines = spark.read.option("lineSep", "\n").text(input_path)
    records, bad = split_json_lines(lines, schema)
    records.write.mode("errorifexists").parquet(clean)
    bad.write.mode("errorifexists").option("lineSep", "\n").text(quarantine)


def sales_ledger_job(lines: DataFrame, output: str) -> dict[str, str]:
    """Build a sales ledger from JSON lines (column ``value``), each transaction
    once however often it was sent. Returns the folders of

    * ``ledger``: transactions whose records all agree,
    * ``review``: every record of the others, and those without a transaction,
    * ``quarantine``: the text of lines that aren't one JSON object.

    Whole numbers may be written with a fraction (5.0). Empty lines are skipped."""
    records, unreadable = sales_records(lines)
    spark = lines.sparkSession
    out = {"quarantine": _write(unreadable, output, "quarantine"), "records": _write(records, output, "records")}
    records = spark.read.parquet(out["records"])
    out["transactions"] = _write(transaction_agreement(records), output, "transactions")
    transactions = spark.read.parquet(out["transactions"])
    out["ledger"] = _write(transactions.filter("agree").select("record.*"), output, "ledger")
    agreed = transactions.filter("agree").select("transactionId")
    out["review"] = _write(records.join(agreed, "transactionId", "left_anti"), output, "review")
    return out


def call_timelines_job(calls_df: DataFrame, output: str) -> str:
    """Write the table of calls, one row per call with its course."""
    call_timelines(calls_df).write.mode("errorifexists").parquet(output)
    return output


def fire_calls_job(spark: SparkSession, input_path: str, output: str,
                   year: int = 2016, from_day: int = 359) -> dict[str, str]:
    """Read service-call CSV files with the declared 34-column schema, then
    write: 5 sample rows, the row count, the distinct call types, the top 35
    types by rows, the table with 10 timestamp columns, the number of
    distinct call-date years and the rows per day from ``from_day`` to the
    end of ``year``. The timestamped table is written first and the
    later answers read single columns of it; the day counts skip row groups
    outside their range of dates."""
    raw = read_csv_with_schema(spark, input_path, FIRE_CALLS_SCHEMA)
    out = {"sample": _write(calls.calls_preview(raw, 5), output, "sample")}
    out["with_timestamps"] = os.path.join(output, "with_timestamps")
    (calls.calls_with_timestamps(raw)
     .write.mode("errorifexists").parquet(out["with_timestamps"]))
    table = spark.read.parquet(out["with_timestamps"])
    ts = F.col("CallDateTS")
    out["records"] = _write(calls.calls_total(table), output, "records")
    # One grouping by call type serves both the distinct types and the top 35.
    out["type_counts"] = _write(group_count(table, ["CallType"]), output, "type_counts")
    type_counts = spark.read.parquet(out["type_counts"])
    out["call_types"] = _write(type_counts.select("CallType"), output, "call_types")
    out["calls_by_type"] = _write(
        top_k(type_counts, [F.desc("count"), F.asc_nulls_first("CallType")], 35), output, "calls_by_type")
    out["years"] = _write(table.select(F.year(ts)).distinct().agg(F.count(F.lit(1)).alias("years")),
                          output, "years")
    start = F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), max(from_day, 1) - 1).cast("timestamp")
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)).cast("timestamp")
    per_day = (table.filter((ts >= start) & (ts < end))
               .groupBy(F.dayofyear(ts).alias("day_of_year"))
               .agg(F.count(F.lit(1)).alias("count")).orderBy("day_of_year"))
    out["per_day"] = _write(per_day, output, "per_day")
    return out


def dedup_calls_job(calls_df: DataFrame, output: str) -> str:
    """Write each distinct call record once (all columns unchanged)."""
    calls.dedup_calls(calls_df).write.mode("errorifexists").parquet(output)
    return output
