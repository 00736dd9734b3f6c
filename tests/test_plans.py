"""Physical plans: built-in expressions only, filters and column pruning at the scan, and
one scan where one pass suffices."""

import pytest

from quarry.plans import documents, feed, logs, passengers, patients, shoppers, stocks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    stocks.most_volatile_tickers, stocks.ticker_count_by_length, stocks.stock_market_report,
    patients.patient_summary, patients.patient_crosstab, shoppers.shopper_box_stats,
    shoppers.shopper_histograms, passengers.passenger_cleaned, logs.top_hosts_by_bytes,
    feed.message_sentiment, feed.fold_accents, documents.word_count, documents.common_words_by_language,
])
def test_no_python_evaluation(spark, sf_small, query):
    text = plan(query(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_ticker_filter_reaches_the_scan(spark, sf_small):
    text = plan(stocks.best_intraday_gain_days(spark, sf_small, ticker="ZZZ"))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,ZZZ)" in text


def test_only_needed_columns_are_read(spark, sf_small):
    text = plan(logs.log_static_summary(spark, sf_small))
    assert "ReadSchema: struct<bytes:bigint>" in text
    text = plan(stocks.up_close_share(spark, sf_small))
    assert "ReadSchema: struct<open:double,close:double>" in text


@pytest.mark.parametrize("query", [stocks.up_close_share, stocks.close_at_high_share,
                                   stocks.ticker_count_by_length, shoppers.shopper_correlation_by_genre,
                                   shoppers.shopper_correlations])
def test_one_scan(spark, sf_small, query):
    assert plan(query(spark, sf_small)).count("FileScan parquet") == 1


def test_report_reuses_the_per_ticker_shuffle(spark, sf_small):
    df = stocks.stock_market_report(spark, sf_small)
    df.collect()
    assert "ReusedExchange" in plan(df)


@pytest.mark.parametrize("query,partial", [
    (logs.top_hosts_by_bytes, "partial_sum"), (documents.word_count, "partial_count"),
    (stocks.most_volatile_tickers, "partial_stddev_samp"), (feed.track_messages, "partial_min_by"),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, sf_small, query, partial):
    # a key holding a large share of rows becomes one partial row per task before the exchange
    text = plan(query(spark, sf_small))
    assert partial in text
    assert text.index("Exchange hashpartitioning") < text.rindex(partial)


def test_staff_joins_share_one_partitioning(spark, sf_small):
    from quarry.plans import staff
    from quarry.sources.tables import read_table
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = staff.consolidate_staff(read_table(spark, sf_small, "staff"), read_table(spark, sf_small, "salaries"),
                                     read_table(spark, sf_small, "job_titles"))
        text = plan(df)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # both joins are on the employee id: three inputs shuffled once each, the join output not again
    assert text.count("SortMergeJoin") == 2 and text.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("query", [stocks.most_volatile_tickers, logs.top_hosts_by_bytes,
                                   passengers.largest_families, patients.stroke_top_ages])
def test_top_k_is_a_per_task_top_k(spark, sf_small, query):
    df = query(spark, sf_small)
    df.collect()
    text = plan(df)
    assert "TakeOrderedAndProject" in text and "Exchange rangepartitioning" not in text
