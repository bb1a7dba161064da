"""Physical plans: built-in operators only, pruned scans, top-k without a full sort."""

from emberline import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [
    reports.word_count, reports.char_count, reports.letter_frequency, reports.line_profile,
    reports.top_words, reports.bids_per_item, reports.winning_bids, reports.sales_total,
    reports.sales_by_item_name, reports.calls_by_type, reports.calls_with_timestamps,
    reports.response_time_by_type, reports.call_timestamp_failures, reports.approx_top_words,
]


def test_no_python_evaluation(spark, sf001):
    for fn in ALL:
        plan = plan_of(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    df = reports.calls_per_day(spark, sf001)
    df.collect()
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<CallDate:string>" in formatted
    assert "ReadSchema: struct<CallType:string>" in \
        reports.calls_by_type(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_filter_reaches_scan(spark, sf001):
    formatted = reports.bids_above_price(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100.0)]" in formatted


def test_top_k_without_full_sort(spark, sf001):
    for fn in (reports.top_words, reports.calls_by_type, reports.top_customers):
        assert "TakeOrderedAndProject" in plan_of(fn(spark, sf001)), fn.__name__


def test_top_k_per_group_limits_before_the_shuffle(spark):
    from pyspark.sql import functions as F
    from emberline.operators.ranking import top_k_per_group
    df = spark.range(2000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    small = top_k_per_group(df, ["g"], [F.desc("v")], 5)
    assert "WindowGroupLimit" in plan_of(small)
    big_k = top_k_per_group(df, ["g"], [F.desc("v")], 1500)
    assert sorted(tuple(r) for r in small.collect()) == \
        sorted(tuple(r) for r in big_k.filter("rank <= 5").collect())


def test_year_prefilter_reaches_scan(spark, sf001):
    formatted = reports.calls_per_day(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "StringEndsWith(CallDate,/2016)" in formatted
