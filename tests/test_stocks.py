import pytest
from pyspark.sql import functions as F

from quarry.plans import stocks
from tests.conftest import check_against_sql

QUERIES = [
    ("quote_row_count", stocks.QUOTE_ROW_COUNT_SQL, False),
    ("ticker_row_count", stocks.TICKER_ROW_COUNT_SQL, False),
    ("company_count", stocks.COMPANY_COUNT_SQL, False),
    ("up_close_share", stocks.UP_CLOSE_SHARE_SQL, False),
    ("close_at_high_share", stocks.CLOSE_AT_HIGH_SHARE_SQL, False),
    ("ticker_high_summary", stocks.TICKER_HIGH_SUMMARY_SQL, False),
    ("ticker_volume_summary", stocks.TICKER_VOLUME_SUMMARY_SQL, False),
    ("most_volatile_tickers", stocks.MOST_VOLATILE_TICKERS_SQL, True),
    ("busiest_trade_dates", stocks.BUSIEST_TRADE_DATES_SQL, True),
    ("most_traded_tickers", stocks.MOST_TRADED_TICKERS_SQL, True),
    ("least_traded_tickers", stocks.LEAST_TRADED_TICKERS_SQL, True),
    ("tickers_with_prefix_count", stocks.TICKERS_WITH_PREFIX_COUNT_SQL, False),
    ("best_intraday_gain_days", stocks.BEST_INTRADAY_GAIN_DAYS_SQL, False),
    ("ticker_count_by_length", stocks.TICKER_COUNT_BY_LENGTH_SQL, True),
    ("ticker_close_correlation", stocks.TICKER_CLOSE_CORRELATION_SQL, False),
    ("stock_performance_report", stocks.STOCK_PERFORMANCE_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", QUERIES, ids=[q[0] for q in QUERIES])
def test_stock_query_matches_sql(spark, sf_mid, name, sql, ordered):
    df = getattr(stocks, name)(spark, sf_mid)
    rows = check_against_sql(df, sf_mid, sql, ordered)
    assert rows is not None


def test_report_has_fifteen_answers(spark, sf_small):
    rows = stocks.stock_market_report(spark, sf_small).collect()
    assert sorted(r.question for r in rows) == list(range(1, 16))


def test_minimum_slice_values(spark, sf_small):
    rows = stocks.most_volatile_tickers(spark, sf_small).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    stds = [r.stddev_close for r in rows]
    assert stds == sorted(stds, reverse=True)


def test_report_answers_equal_the_single_queries(spark, sf_mid):
    import json
    report = {r.question: json.loads(r.answer) for r in stocks.stock_market_report(spark, sf_mid).collect()}
    singles = [stocks.quote_row_count, stocks.ticker_row_count, stocks.company_count, stocks.up_close_share,
               stocks.ticker_high_summary, stocks.most_volatile_tickers, stocks.busiest_trade_dates,
               stocks.most_traded_tickers, stocks.tickers_with_prefix_count, stocks.close_at_high_share,
               stocks.best_intraday_gain_days, stocks.ticker_volume_summary, stocks.ticker_count_by_length,
               stocks.least_traded_tickers, stocks.ticker_close_correlation]
    for i, fn in enumerate(singles, start=1):
        df = fn(spark, sf_mid)
        want = json.loads(df.agg(F.to_json(F.collect_list(F.struct(*df.columns)))).collect()[0][0])
        key = lambda d: json.dumps(d, sort_keys=True)
        assert sorted(report[i], key=key) == sorted(want, key=key), i


def test_bar_files_keep_lines_that_do_not_fit(spark, tmp_path):
    # made-up bars: two good lines, then a wrong type, a missing field and one field too many
    good = ['2024-03-01,1.5,,1.0,2.0,10,"A ""B"", C "', "2024-03-04,,,,,,"]
    bad = ["2024-03-05,1.5,2.5,1.0,2.0,many,AB", "2024-03-06,1.5,2.5,1.0,2.0,10", "2024-03-07,1.5,2.5,1.0,2.0,10,AB,"]
    (tmp_path / "bars.csv").write_text("\n".join(["date,open,high,low,close,volume,name", *good, *bad]) + "\n")
    loaded = stocks.load_bar_files(spark, str(tmp_path / "bars.csv"), str(tmp_path / "out"), "march_bars")
    assert sorted(r.line for r in loaded.where("rejected").collect()) == bad
    assert loaded.where("rejected AND (date IS NOT NULL OR open IS NOT NULL OR name IS NOT NULL)").count() == 0
    rows = spark.sql("SELECT day(date), open, high, volume, name FROM march_bars ORDER BY date").collect()
    assert [tuple(r) for r in rows] == [(1, 1.5, None, 10, 'A "B", C '), (4, None, None, None, None)]
