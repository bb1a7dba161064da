"""The analyses bound to a folder of Parquet tables.

Each function takes a session and the folder holding ``fire_calls``,
``auction_bids``, ``purchase_json``, ``corpus_lines`` and ``feed_lines`` (one
``<name>.parquet`` each) and returns the result DataFrame. Most are lazy. Those
that fit a model, link records or write tables run Spark jobs before they
return, and keep what they write below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import characters
from emberline.functions.timeparse import parse_date, parse_datetime
from emberline.operators import relational
from emberline.operators.relational import count_rows
from emberline.plans import (
    auction_models, auctions, call_groups, call_models, calls, hotspots, incidents, influence, item_prices, jobs, occupancy, passages, phrases,
    sales, spelling, volume_breaks, words)
from emberline.session import fresh_path
from emberline.streaming import feed
from emberline.sources.json import parse_purchase_lines
from emberline.sources.tables import load_table


def _calls(spark: SparkSession, d: str) -> DataFrame:
    return load_table(spark, d, "fire_calls")


def _bids(spark: SparkSession, d: str) -> DataFrame:
    return load_table(spark, d, "auction_bids")


def _records(spark: SparkSession, d: str, exact: bool = False) -> DataFrame:
    return parse_purchase_lines(load_table(spark, d, "purchase_json"), exact_amount=exact)


def _corpus(spark: SparkSession, d: str) -> DataFrame:
    return words.corpus_lines(load_table(spark, d, "corpus_lines"))


# Units and whole calls
def unit_busy_time(spark: SparkSession, d: str) -> DataFrame:
    return occupancy.unit_busy_time(_calls(spark, d))


def peak_units_busy(spark: SparkSession, d: str) -> DataFrame:
    return occupancy.peak_units_busy(_calls(spark, d))


def call_events(spark: SparkSession, d: str) -> DataFrame:
    return call_groups.call_events(_calls(spark, d))


def call_timelines_job(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(jobs.call_timelines_job(_calls(spark, d), fresh_path(spark, "call-timelines")))


def calls_by_city_normalised(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_city(_calls(spark, d), load_table(spark, d, "city_names"))


def call_hotspots(spark: SparkSession, d: str) -> DataFrame:
    return hotspots.call_hotspots(_calls(spark, d))


def call_volume_breaks(spark: SparkSession, d: str) -> DataFrame:
    return volume_breaks.call_volume_breaks(_calls(spark, d))


def incidents_in_period(spark: SparkSession, d: str) -> DataFrame:
    """Every period's incidents, from daily summaries written first."""
    summaries = fresh_path(spark, "daily-incidents")
    incidents.write_daily_incidents(_calls(spark, d), summaries)
    return incidents.incidents_in_periods(spark, summaries)


# Learning from auctions and sales
def bidder_influence(spark: SparkSession, d: str) -> DataFrame:
    return influence.bidder_influence(_bids(spark, d))


def auction_price_forecast(spark: SparkSession, d: str) -> DataFrame:
    return auction_models.auction_price_forecast(_bids(spark, d))


def auction_and_sale_prices(spark: SparkSession, d: str) -> DataFrame:
    return item_prices.auction_and_sale_prices(_bids(spark, d), sales_ledger_job(spark, d))


def items_bought_together(spark: SparkSession, d: str) -> DataFrame:
    return sales.items_bought_together(_records(spark, d))


def sales_ledger_job(spark: SparkSession, d: str) -> DataFrame:
    out = jobs.sales_ledger_job(load_table(spark, d, "purchase_json"), fresh_path(spark, "sales-ledger"))
    return spark.read.parquet(out["ledger"])


# Text corpus
def phrase_search(spark: SparkSession, d: str, phrase: list[str] | None = None) -> DataFrame:
    """Every place of ``phrase``, by default the most frequent word followed by the
    second, from an index written first."""
    index = fresh_path(spark, "word-index")
    phrases.write_word_index(_corpus(spark, d), index)
    words_sought = phrase or phrases.most_frequent_words(spark, index)
    places = phrases.find_phrase(spark, index, words_sought or [""])
    return places if phrase or len(words_sought) == 2 else places.limit(0)


def repeated_passages(spark: SparkSession, d: str) -> DataFrame:
    return passages.repeated_passages(phrases.numbered_words(_corpus(spark, d)))


def spelling_neighbours(spark: SparkSession, d: str) -> DataFrame:
    return spelling.spelling_neighbours(words.frequent_words(_corpus(spark, d)))


def file_key_words(spark: SparkSession, d: str) -> DataFrame:
    return words.file_key_words(_corpus(spark, d))


def word_count(spark: SparkSession, d: str) -> DataFrame:
    return words.word_count(_corpus(spark, d))


def frequent_words(spark: SparkSession, d: str) -> DataFrame:
    return words.frequent_words(_corpus(spark, d))


def char_count(spark: SparkSession, d: str) -> DataFrame:
    return words.char_count(_corpus(spark, d))


def split_words(spark: SparkSession, d: str) -> DataFrame:
    return words.split_words(_corpus(spark, d))


def top_words(spark: SparkSession, d: str) -> DataFrame:
    return words.top_words(_corpus(spark, d))


def word_count_by_file(spark: SparkSession, d: str) -> DataFrame:
    return words.word_count_by_file(_corpus(spark, d))


def letter_frequency(spark: SparkSession, d: str) -> DataFrame:
    return words.letter_frequency(_corpus(spark, d))


def line_profile(spark: SparkSession, d: str) -> DataFrame:
    return words.line_profile(_corpus(spark, d))


def corpus_text_quality(spark: SparkSession, d: str) -> DataFrame:
    return words.corpus_text_quality(load_table(spark, d, "corpus_lines"))


def approx_top_words(spark: SparkSession, d: str) -> DataFrame:
    return words.approx_top_words(_corpus(spark, d))


def approx_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    return words.approx_distinct_words(_corpus(spark, d))


# Auction bids
def auction_count(spark: SparkSession, d: str) -> DataFrame:
    return auctions.auction_count(_bids(spark, d))


def bids_per_item(spark: SparkSession, d: str) -> DataFrame:
    return auctions.bids_per_item(_bids(spark, d))


def bid_count_stats(spark: SparkSession, d: str) -> DataFrame:
    return auctions.bid_count_stats(_bids(spark, d))


def bids_above_price(spark: SparkSession, d: str) -> DataFrame:
    return auctions.bids_above_price(_bids(spark, d))


def auction_bid_counts(spark: SparkSession, d: str) -> DataFrame:
    return auctions.auction_bid_counts(_bids(spark, d))


def auction_max_price(spark: SparkSession, d: str) -> DataFrame:
    return auctions.auction_max_price(_bids(spark, d))


def auction_summary(spark: SparkSession, d: str) -> DataFrame:
    return auctions.auction_summary(_bids(spark, d))


def bidder_activity(spark: SparkSession, d: str) -> DataFrame:
    return auctions.bidder_activity(_bids(spark, d))


def winning_bids(spark: SparkSession, d: str) -> DataFrame:
    return auctions.winning_bids(_bids(spark, d))


def item_auction_counts(spark: SparkSession, d: str) -> DataFrame:
    return auctions.item_auction_counts(_bids(spark, d))


def auction_price_consistency(spark: SparkSession, d: str) -> DataFrame:
    return auctions.auction_price_consistency(_bids(spark, d))


def approx_auction_count(spark: SparkSession, d: str) -> DataFrame:
    return auctions.approx_auction_count(_bids(spark, d))


def approx_bid_count_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return auctions.approx_bid_count_quantiles(_bids(spark, d))


# Sales records
def sales_total(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_total(_records(spark, d))


def sales_total_cents(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_total_cents(_records(spark, d, exact=True))


def sales_by_item_name(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_by_item_name(_records(spark, d))


def sales_by_customer(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_by_customer(_records(spark, d))


def sales_by_item_total(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_by_item_total(_records(spark, d))


def sales_refunds(spark: SparkSession, d: str) -> DataFrame:
    return sales.sales_refunds(_records(spark, d))


def top_customers(spark: SparkSession, d: str) -> DataFrame:
    return sales.top_customers(_records(spark, d))


def duplicate_transactions(spark: SparkSession, d: str) -> DataFrame:
    return sales.duplicate_transactions(_records(spark, d))


# Service calls
def calls_preview(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_preview(_calls(spark, d))


def calls_total(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_total(_calls(spark, d))


def call_types(spark: SparkSession, d: str) -> DataFrame:
    return calls.call_types(_calls(spark, d))


def calls_by_type(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_type(_calls(spark, d))


def calls_with_timestamps(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_with_timestamps(_calls(spark, d))


def call_year_count(spark: SparkSession, d: str) -> DataFrame:
    return calls.call_year_count(_calls(spark, d))


def calls_per_day(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_per_day(_calls(spark, d))


def call_timestamp_failures(spark: SparkSession, d: str) -> DataFrame:
    return calls.call_timestamp_failures(_calls(spark, d))


def calls_per_year(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_per_year(_calls(spark, d))


def calls_per_month(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_per_month(_calls(spark, d))


def calls_by_type_and_year(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_type_and_year(_calls(spark, d))


def incidents_by_type(spark: SparkSession, d: str) -> DataFrame:
    return calls.incidents_by_type(_calls(spark, d))


def unit_dispatch_counts(spark: SparkSession, d: str) -> DataFrame:
    return calls.unit_dispatch_counts(_calls(spark, d))


def response_time_by_type(spark: SparkSession, d: str) -> DataFrame:
    return calls.response_time_by_type(_calls(spark, d))


def response_time_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return calls.response_time_percentiles(_calls(spark, d))


def calls_by_hour(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_hour(_calls(spark, d))


def calls_by_battalion(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_battalion(_calls(spark, d))


def daily_call_volume(spark: SparkSession, d: str) -> DataFrame:
    return calls.daily_call_volume(_calls(spark, d))


def approx_distinct_incidents(spark: SparkSession, d: str) -> DataFrame:
    return calls.approx_distinct_incidents(_calls(spark, d))


def unit_turnout_time(spark: SparkSession, d: str) -> DataFrame:
    return calls.unit_turnout_time(_calls(spark, d))


def transport_times(spark: SparkSession, d: str) -> DataFrame:
    return calls.transport_times(_calls(spark, d))


def calls_by_neighborhood(spark: SparkSession, d: str) -> DataFrame:
    return calls.calls_by_neighborhood(_calls(spark, d))


def units_per_call(spark: SparkSession, d: str) -> DataFrame:
    return calls.units_per_call(_calls(spark, d))


def call_type_variants(spark: SparkSession, d: str) -> DataFrame:
    return calls.call_type_variants(_calls(spark, d))


def call_type_group_classifier(spark: SparkSession, d: str) -> DataFrame:
    return call_models.call_type_group_classifier(_calls(spark, d))


def call_volume_forecast(spark: SparkSession, d: str) -> DataFrame:
    return call_models.call_volume_forecast(_calls(spark, d))


# Received line feed
def feed_lateness(spark: SparkSession, d: str) -> DataFrame:
    """Per 10-second arrival window: lines, out-of-order lines and the largest
    lateness, for sizing a stream watermark."""
    return feed.feed_lateness(load_table(spark, d, "feed_lines"))


# Building blocks, each applied to a whole table. They are the single
# operators the analyses above are composed of, runnable on their own.
def project(spark: SparkSession, d: str) -> DataFrame:
    """Keep named columns: customer and item of every sales record."""
    return _records(spark, d).select("customerId", "itemName")


def replace_columns(spark: SparkSession, d: str) -> DataFrame:
    """Append derived columns and drop their inputs: the ten parsed dates."""
    return calls.calls_with_timestamps(_calls(spark, d))


def filter_sql(spark: SparkSession, d: str) -> DataFrame:
    """Keep rows where a SQL predicate holds (NULL is dropped): price > 100."""
    return _bids(spark, d).filter("price > 100")


def filter_columns(spark: SparkSession, d: str) -> DataFrame:
    """AND-ed column predicates on computed values: calls dated in 2016 on or
    after day 359."""
    ts = parse_date("CallDate")
    return _calls(spark, d).filter((F.year(ts) == 2016) & (F.dayofyear(ts) >= 359))


def filter_min_count(spark: SparkSession, d: str) -> DataFrame:
    """Inclusive threshold on an aggregate (HAVING): words seen at least twice."""
    return words.frequent_words(_corpus(spark, d), 2)


def row_count(spark: SparkSession, d: str) -> DataFrame:
    """Number of call records."""
    return count_rows(_calls(spark, d), "count")


def distinct_values(spark: SparkSession, d: str) -> DataFrame:
    """The distinct call types (NULL once)."""
    return _calls(spark, d).select("CallType").distinct()


def distinct_count(spark: SparkSession, d: str) -> DataFrame:
    """Distinct auction ids over all bids, NULL counting once."""
    return relational.distinct_count(_bids(spark, d), ["auctionid"], "count")


def group_count(spark: SparkSession, d: str) -> DataFrame:
    """Rows per auction and item; NULL is a group."""
    return relational.group_count(_bids(spark, d), ["auctionid", "item"])


def group_count_non_null(spark: SparkSession, d: str) -> DataFrame:
    """Non-NULL bids per auction and item."""
    return _bids(spark, d).groupBy("auctionid", "item").agg(F.count("bid").alias("count"))


def group_max(spark: SparkSession, d: str) -> DataFrame:
    """Highest price per auction and item."""
    return _bids(spark, d).groupBy("auctionid", "item").agg(F.max("price").alias("max"))


def global_sum(spark: SparkSession, d: str) -> DataFrame:
    """Sum of the amount paid over all sales records."""
    return _records(spark, d).agg(F.sum("amountPaid").alias("sum"))


def group_size_stats(spark: SparkSession, d: str) -> DataFrame:
    """Minimum, mean and maximum rows per item and auction."""
    return relational.group_size_stats(_bids(spark, d), ["item", "auctionid"])


def sum_by_key(spark: SparkSession, d: str) -> DataFrame:
    """Pair each word with a weight of 1 and add the weights per word."""
    weighted = words.words(_corpus(spark, d)).select("word", F.lit(1).alias("w"))
    return weighted.groupBy("word").agg(F.sum("w").alias("count"))


def sort_ascending(spark: SparkSession, d: str) -> DataFrame:
    """Global ascending sort, NULLs first, byte order: records by item name."""
    return relational.sort_spread(_records(spark, d), [F.asc_nulls_first("itemName")],
                                  [F.asc_nulls_first("customerId"), F.asc_nulls_first("transactionId")])


def top_k(spark: SparkSession, d: str) -> DataFrame:
    """The 35 call types with the most records."""
    return calls.calls_by_type(_calls(spark, d), 35)


def preview(spark: SparkSession, d: str) -> DataFrame:
    """Twenty arbitrary call records, unchanged."""
    return _calls(spark, d).limit(20)


def explode_chars(spark: SparkSession, d: str) -> DataFrame:
    """One row per character (code point) of every corpus line."""
    return _corpus(spark, d).select(F.explode(characters("line")).alias("ch"))


def parse_date_column(spark: SparkSession, d: str) -> DataFrame:
    """Each call date string with its parsed timestamp (NULL when invalid)."""
    return _calls(spark, d).select("CallDate", parse_date("CallDate").alias("CallDateTS"))


def parse_datetime_12h(spark: SparkSession, d: str) -> DataFrame:
    """Each received date-time string with its parsed timestamp (NULL when invalid)."""
    return _calls(spark, d).select("ReceivedDtTm", parse_datetime("ReceivedDtTm").alias("ReceivedDtTmTS"))


def epoch_to_timestamp(spark: SparkSession, d: str) -> DataFrame:
    """Epoch seconds of the received time back to a timestamp."""
    epoch = F.unix_timestamp(parse_datetime("ReceivedDtTm"))
    return _calls(spark, d).select(epoch.alias("epoch"), F.timestamp_seconds(epoch).alias("ts"))


def extract_year(spark: SparkSession, d: str) -> DataFrame:
    """Calendar year of every call date."""
    return _calls(spark, d).select(F.year(parse_date("CallDate")).alias("year"))


def extract_day_of_year(spark: SparkSession, d: str) -> DataFrame:
    """Day of year of every call date."""
    return _calls(spark, d).select(F.dayofyear(parse_date("CallDate")).alias("day_of_year"))


def register_view(spark: SparkSession, d: str) -> DataFrame:
    """Name the bids for SQL; the view stores no data. Returns the view."""
    _bids(spark, d).createOrReplaceTempView("auction")
    return spark.table("auction")


def sql_query(spark: SparkSession, d: str) -> DataFrame:
    """Query a registered view with SQL: non-NULL bids per auction and item."""
    _bids(spark, d).createOrReplaceTempView("auction")
    return spark.sql("SELECT auctionid, item, count(bid) AS BidCount FROM auction GROUP BY auctionid, item")


# DuckDB statements for the building blocks above.
PROJECT_SQL = sales.DUCKDB_RECORDS + "SELECT customerId, itemName FROM records"
SORT_ASCENDING_SQL = sales.DUCKDB_RECORDS + (
    "SELECT transactionId, customerId, itemId, itemName, amountPaid FROM records "
    "ORDER BY itemName NULLS FIRST, customerId NULLS FIRST, transactionId NULLS FIRST")
FILTER_SQL_SQL = "SELECT * FROM auction_bids WHERE price > 100"
FILTER_COLUMNS_SQL = (f"SELECT * FROM fire_calls WHERE year({calls._d('CallDate')}) = 2016 "
                      f"AND dayofyear({calls._d('CallDate')}) >= 359")
ROW_COUNT_SQL = "SELECT count(*) AS count FROM fire_calls"
DISTINCT_VALUES_SQL = "SELECT DISTINCT CallType FROM fire_calls"
DISTINCT_COUNT_SQL = "SELECT count(*) AS count FROM (SELECT DISTINCT auctionid FROM auction_bids)"
GROUP_COUNT_SQL = "SELECT auctionid, item, count(*) AS count FROM auction_bids GROUP BY 1, 2"
GROUP_COUNT_NON_NULL_SQL = "SELECT auctionid, item, count(bid) AS count FROM auction_bids GROUP BY 1, 2"
GROUP_MAX_SQL = "SELECT auctionid, item, max(price) AS max FROM auction_bids GROUP BY 1, 2"
GLOBAL_SUM_SQL = sales.SALES_TOTAL_SQL.replace("AS total_paid", "AS sum")
GROUP_SIZE_STATS_SQL = auctions.BID_COUNT_STATS_SQL
SUM_BY_KEY_SQL = words.WORD_COUNT_SQL
EXPLODE_CHARS_SQL = r"""
SELECT unnest(regexp_extract_all(regexp_replace(value, '\r$', ''), '(?s).')) AS ch FROM corpus_lines
"""
PARSE_DATE_COLUMN_SQL = f"SELECT CallDate, {calls._d('CallDate')} AS CallDateTS FROM fire_calls"
PARSE_DATETIME_12H_SQL = f"SELECT ReceivedDtTm, {calls._dt('ReceivedDtTm')} AS ReceivedDtTmTS FROM fire_calls"
EXTRACT_YEAR_SQL = f"SELECT CAST(year({calls._d('CallDate')}) AS INTEGER) AS year FROM fire_calls"
EXTRACT_DAY_OF_YEAR_SQL = f"SELECT CAST(dayofyear({calls._d('CallDate')}) AS INTEGER) AS day_of_year FROM fire_calls"
REGISTER_VIEW_SQL = "SELECT * FROM auction_bids"
SQL_QUERY_SQL = "SELECT auctionid, item, count(bid) AS BidCount FROM auction_bids GROUP BY 1, 2"


def _inherit_docs() -> None:
    """Give each binding above the docstring of the analysis it runs."""
    for name, fn in list(globals().items()):
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != __name__:
            continue
        if fn.__doc__:
            continue
        for module in (words, auctions, sales, calls, call_models):
            source = getattr(module, name, None)
            if callable(source) and source.__doc__:
                fn.__doc__ = source.__doc__
                break


_inherit_docs()
