"""Each analysis against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from emberline import reports
from emberline.plans import auctions, calls, item_prices, sales, words
from emberline.streaming import feed

TABLES = ["fire_calls", "auction_bids", "purchase_json", "corpus_lines", "feed_lines", "city_names"]

CASES = {
    "word_count": (reports.word_count, words.WORD_COUNT_SQL),
    "frequent_words": (reports.frequent_words, words.FREQUENT_WORDS_SQL),
    "char_count": (reports.char_count, words.CHAR_COUNT_SQL),
    "split_words": (reports.split_words, words.SPLIT_WORDS_SQL),
    "top_words": (reports.top_words, words.TOP_WORDS_SQL),
    "word_count_by_file": (reports.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "letter_frequency": (reports.letter_frequency, words.LETTER_FREQUENCY_SQL),
    "line_profile": (reports.line_profile, words.LINE_PROFILE_SQL),
    "auction_count": (reports.auction_count, auctions.AUCTION_COUNT_SQL),
    "bids_per_item": (reports.bids_per_item, auctions.BIDS_PER_ITEM_SQL),
    "bid_count_stats": (reports.bid_count_stats, auctions.BID_COUNT_STATS_SQL),
    "bids_above_price": (reports.bids_above_price, auctions.BIDS_ABOVE_PRICE_SQL),
    "auction_bid_counts": (reports.auction_bid_counts, auctions.AUCTION_BID_COUNTS_SQL),
    "auction_max_price": (reports.auction_max_price, auctions.AUCTION_MAX_PRICE_SQL),
    "auction_summary": (reports.auction_summary, auctions.AUCTION_SUMMARY_SQL),
    "bidder_activity": (reports.bidder_activity, auctions.BIDDER_ACTIVITY_SQL),
    "winning_bids": (reports.winning_bids, auctions.WINNING_BIDS_SQL),
    "item_auction_counts": (reports.item_auction_counts, auctions.ITEM_AUCTION_COUNTS_SQL),
    "sales_total": (reports.sales_total, sales.SALES_TOTAL_SQL),
    "sales_total_cents": (reports.sales_total_cents, sales.SALES_TOTAL_CENTS_SQL),
    "sales_by_item_name": (reports.sales_by_item_name, sales.SALES_BY_ITEM_NAME_SQL),
    "sales_by_customer": (reports.sales_by_customer, sales.SALES_BY_CUSTOMER_SQL),
    "sales_by_item_total": (reports.sales_by_item_total, sales.SALES_BY_ITEM_TOTAL_SQL),
    "top_customers": (reports.top_customers, sales.TOP_CUSTOMERS_SQL),
    "duplicate_transactions": (reports.duplicate_transactions, sales.DUPLICATE_TRANSACTIONS_SQL),
    "calls_total": (reports.calls_total, calls.CALLS_TOTAL_SQL),
    "call_types": (reports.call_types, calls.CALL_TYPES_SQL),
    "calls_by_type": (reports.calls_by_type, calls.CALLS_BY_TYPE_SQL),
    "calls_with_timestamps": (reports.calls_with_timestamps, calls.CALLS_WITH_TIMESTAMPS_SQL),
    "call_year_count": (reports.call_year_count, calls.CALL_YEAR_COUNT_SQL),
    "calls_per_day": (reports.calls_per_day, calls.CALLS_PER_DAY_SQL),
    "call_timestamp_failures": (reports.call_timestamp_failures, calls.CALL_TIMESTAMP_FAILURES_SQL),
    "calls_per_year": (reports.calls_per_year, calls.CALLS_PER_YEAR_SQL),
    "calls_per_month": (reports.calls_per_month, calls.CALLS_PER_MONTH_SQL),
    "calls_by_type_and_year": (reports.calls_by_type_and_year, calls.CALLS_BY_TYPE_AND_YEAR_SQL),
    "incidents_by_type": (reports.incidents_by_type, calls.INCIDENTS_BY_TYPE_SQL),
    "unit_dispatch_counts": (reports.unit_dispatch_counts, calls.UNIT_DISPATCH_COUNTS_SQL),
    "response_time_by_type": (reports.response_time_by_type, calls.RESPONSE_TIME_BY_TYPE_SQL),
    "unit_turnout_time": (reports.unit_turnout_time, calls.UNIT_TURNOUT_TIME_SQL),
    "transport_times": (reports.transport_times, calls.TRANSPORT_TIMES_SQL),
    "calls_by_hour": (reports.calls_by_hour, calls.CALLS_BY_HOUR_SQL),
    "calls_by_battalion": (reports.calls_by_battalion, calls.CALLS_BY_BATTALION_SQL),
    "daily_call_volume": (reports.daily_call_volume, calls.DAILY_CALL_VOLUME_SQL),
    "calls_by_neighborhood": (reports.calls_by_neighborhood, calls.CALLS_BY_NEIGHBORHOOD_SQL),
    "units_per_call": (reports.units_per_call, calls.UNITS_PER_CALL_SQL),
    "auction_price_consistency": (reports.auction_price_consistency, auctions.AUCTION_PRICE_CONSISTENCY_SQL),
    "call_type_variants": (reports.call_type_variants, calls.CALL_TYPE_VARIANTS_SQL),
    "feed_lateness": (reports.feed_lateness, feed.FEED_LATENESS_SQL),
    "corpus_text_quality": (reports.corpus_text_quality, words.CORPUS_TEXT_QUALITY_SQL),
    "sales_refunds": (reports.sales_refunds, sales.SALES_REFUNDS_SQL),
    "calls_by_city_normalised": (reports.calls_by_city_normalised, calls.CALLS_BY_CITY_SQL),
    "file_key_words": (reports.file_key_words, words.FILE_KEY_WORDS_SQL),
    "items_bought_together": (reports.items_bought_together, sales.ITEMS_BOUGHT_TOGETHER_SQL),
    "sales_ledger_job": (reports.sales_ledger_job, sales.SALES_LEDGER_SQL),
    "auction_and_sale_prices": (reports.auction_and_sale_prices, item_prices.AUCTION_AND_SALE_PRICES_SQL),
    "project": (reports.project, reports.PROJECT_SQL),
    "filter_sql": (reports.filter_sql, reports.FILTER_SQL_SQL),
    "filter_columns": (reports.filter_columns, reports.FILTER_COLUMNS_SQL),
    "row_count": (reports.row_count, reports.ROW_COUNT_SQL),
    "distinct_count": (reports.distinct_count, reports.DISTINCT_COUNT_SQL),
    "group_count": (reports.group_count, reports.GROUP_COUNT_SQL),
    "group_count_non_null": (reports.group_count_non_null, reports.GROUP_COUNT_NON_NULL_SQL),
    "group_max": (reports.group_max, reports.GROUP_MAX_SQL),
    "global_sum": (reports.global_sum, reports.GLOBAL_SUM_SQL),
    "sum_by_key": (reports.sum_by_key, reports.SUM_BY_KEY_SQL),
    "sort_ascending": (reports.sort_ascending, reports.SORT_ASCENDING_SQL),
    "explode_chars": (reports.explode_chars, reports.EXPLODE_CHARS_SQL),
    "parse_date": (reports.parse_date_column, reports.PARSE_DATE_COLUMN_SQL),
    "parse_datetime_12h": (reports.parse_datetime_12h, reports.PARSE_DATETIME_12H_SQL),
    "extract_year": (reports.extract_year, reports.EXTRACT_YEAR_SQL),
    "extract_day_of_year": (reports.extract_day_of_year, reports.EXTRACT_DAY_OF_YEAR_SQL),
    "sql_query": (reports.sql_query, reports.SQL_QUERY_SQL),
}

STREAM_SQL_CHECKS = {
    "window_word_counts": feed.STREAM_WORD_COUNT_SQL,
    "top_words_per_window": feed.STREAM_BATCH_TOP_WORDS_SQL,
    "rising_words": feed.RISING_WORDS_SQL,
}


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy" or type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        return str(t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t)
    return v


def canon(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, tables, name):
    folder, con = tables
    fn, sql = CASES[name]
    got = fn(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert canon(got) == canon(want)


def test_new_words_match_duckdb(spark, tables, scratch):
    folder, con = tables
    source, out = scratch("feed"), scratch("new-words")
    spark.read.parquet(f"{folder}/feed_lines.parquet").repartition(4).write.parquet(source)
    known = words.corpus_lines(spark.read.parquet(f"{folder}/corpus_lines.parquet"))
    feed.start_new_words(feed.line_stream(spark, source, max_files_per_trigger=2), known, out, scratch("checkpoint"),
                         {"availableNow": True}).awaitTermination()
    got = feed.read_new_words(spark, out).toPandas()
    assert len(got) and canon(got) == canon(con.execute(feed.NEW_WORDS_SQL).df())


@pytest.mark.parametrize("name", sorted(STREAM_SQL_CHECKS))
def test_window_counts_match_duckdb(spark, tables, name):
    folder, con = tables
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    counts = feed.window_word_counts(lines, feed.TREND if name == "rising_words" else feed.BATCH)
    got = counts if name == "window_word_counts" else getattr(feed, name)(counts)
    assert canon(got.toPandas()) == canon(con.execute(STREAM_SQL_CHECKS[name]).df())
