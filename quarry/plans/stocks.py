"""Daily stock bars: the fifteen market questions.

Input is the ``quotes`` table: one row per ticker and trading day with ``date, open, high,
low, close, volume, name``. Repeated rows count each time they occur, as the file is taken
as written. Questions about one ticker take a ``ticker`` parameter; when it is omitted, the
first ticker in code-point order is used (a scalar subquery, evaluated once by Spark).

Every ``*_SQL`` constant states the same result in portable SQL over a view named
``quotes``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_corr
from quarry.operators import relational as rel
from quarry.operators.stats import covariance_stats
from quarry.sources.tables import read_table


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _ticker(quotes: DataFrame, ticker: str | None) -> Column:
    """The requested ticker, or the first one in code-point order."""
    return F.lit(ticker) if ticker is not None else quotes.agg(F.min("name")).scalar()


def _second_ticker(quotes: DataFrame, ticker: str | None) -> Column:
    if ticker is not None:
        return F.lit(ticker)
    first = quotes.agg(F.min("name")).scalar()
    return quotes.where(F.col("name") > first).agg(F.min("name")).scalar()


_FIRST = "(SELECT min(name) FROM quotes)"
_SECOND = f"(SELECT min(name) FROM quotes WHERE name > {_FIRST})"


def quote_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of daily bar rows, repeated rows and rows with NULL prices included."""
    return rel.count_rows(load_quotes(spark, data_dir), name="rows")


QUOTE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM quotes"


def ticker_row_count(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Rows of one ticker (exact, case-sensitive match); 0 when it does not occur."""
    q = load_quotes(spark, data_dir)
    t = _ticker(q, ticker)
    return rel.count_rows(q.where(F.col("name") == t)).select(t.alias("name"), "rows")


TICKER_ROW_COUNT_SQL = f"""
SELECT {_FIRST} AS name, count(*) FILTER (WHERE name = {_FIRST}) AS rows FROM quotes
"""


def company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers, compared exactly; NULL names are not counted."""
    return rel.count_distinct(load_quotes(spark, data_dir), "name", name="companies")


COMPANY_COUNT_SQL = "SELECT count(DISTINCT name) AS companies FROM quotes"


def up_close_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of bars closing above the open, over rows with both prices (one pass)."""
    return rel.predicate_share(load_quotes(spark, data_dir), F.col("close") > F.col("open"), "up_pct")


UP_CLOSE_SHARE_SQL = """
SELECT 100.0 * avg(CASE WHEN close > open THEN 1 ELSE 0 END)
         FILTER (WHERE open IS NOT NULL AND close IS NOT NULL) AS up_pct
FROM quotes
"""


def close_at_high_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of bars whose close equals the day's high exactly."""
    return rel.predicate_share(load_quotes(spark, data_dir), F.col("close") == F.col("high"), "at_high_pct")


CLOSE_AT_HIGH_SHARE_SQL = """
SELECT 100.0 * avg(CASE WHEN close = high THEN 1 ELSE 0 END)
         FILTER (WHERE high IS NOT NULL AND close IS NOT NULL) AS at_high_pct
FROM quotes
"""


def _ticker_summary(q: DataFrame, t: Column, col: str, suffix: str, keep_type: bool) -> DataFrame:
    v = F.when(F.col("name") == t, F.col(col))
    extreme = (lambda c: c) if keep_type else (lambda c: c.cast("double"))
    return q.agg(F.count(v).alias("n"), F.avg(v).alias(f"mean_{suffix}"),
                 F.stddev_samp(v).alias(f"stddev_{suffix}"),
                 extreme(F.min(v)).alias(f"min_{suffix}"), extreme(F.max(v)).alias(f"max_{suffix}"))


def ticker_high_summary(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """n, mean, sample deviation, min and max of one ticker's daily high; n = 0 if absent."""
    q = load_quotes(spark, data_dir)
    return _ticker_summary(q.where(F.col("name") == _ticker(q, ticker)), _ticker(q, ticker), "high", "high", False)


TICKER_HIGH_SUMMARY_SQL = f"""
SELECT count(high) AS n, avg(high) AS mean_high, stddev_samp(high) AS stddev_high,
       min(high) AS min_high, max(high) AS max_high
FROM quotes WHERE name = {_FIRST}
"""


def ticker_volume_summary(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """n, mean, sample deviation, min and max of one ticker's daily volume; n = 0 if absent."""
    q = load_quotes(spark, data_dir)
    return _ticker_summary(q.where(F.col("name") == _ticker(q, ticker)), _ticker(q, ticker),
                           "volume", "volume", True)


TICKER_VOLUME_SUMMARY_SQL = f"""
SELECT count(volume) AS n, avg(volume) AS mean_volume, stddev_samp(volume) AS stddev_volume,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM quotes WHERE name = {_FIRST}
"""


def most_volatile_tickers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k tickers with the largest sample deviation of close; NULL deviations rank last."""
    return rel.top_groups(load_quotes(spark, data_dir), ["name"], F.stddev_samp("close"), k,
                          ascending=False, name="stddev_close")


MOST_VOLATILE_TICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stddev_close DESC NULLS LAST, name) AS INTEGER) AS rank,
       name, stddev_close
FROM (SELECT name, stddev_samp(close) AS stddev_close FROM quotes GROUP BY name)
ORDER BY rank LIMIT 5
"""


def _volume_ranking(q: DataFrame, key: str, k: int, ascending: bool) -> DataFrame:
    totals = q.groupBy(key).agg(F.sum("volume").alias("total_volume")).where(F.col("total_volume").isNotNull())
    order = F.col("total_volume").asc() if ascending else F.col("total_volume").desc()
    return rel.with_rank(totals, [order, F.col(key).asc()], k).select("rank", key, "total_volume")


def busiest_trade_dates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k dates with the largest total volume across all tickers, ties by date."""
    return _volume_ranking(load_quotes(spark, data_dir), "date", k, ascending=False)


BUSIEST_TRADE_DATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, date) AS INTEGER) AS rank, date, total_volume
FROM (SELECT date, CAST(sum(volume) AS BIGINT) AS total_volume FROM quotes GROUP BY date)
WHERE total_volume IS NOT NULL ORDER BY rank LIMIT 5
"""


def most_traded_tickers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k tickers with the largest total volume, ties by name."""
    return _volume_ranking(load_quotes(spark, data_dir), "name", k, ascending=False)


MOST_TRADED_TICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, name) AS INTEGER) AS rank, name, total_volume
FROM (SELECT name, CAST(sum(volume) AS BIGINT) AS total_volume FROM quotes GROUP BY name)
WHERE total_volume IS NOT NULL ORDER BY rank LIMIT 5
"""


def least_traded_tickers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k tickers with the smallest total volume, ties by name."""
    return _volume_ranking(load_quotes(spark, data_dir), "name", k, ascending=True)


LEAST_TRADED_TICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume ASC, name) AS INTEGER) AS rank, name, total_volume
FROM (SELECT name, CAST(sum(volume) AS BIGINT) AS total_volume FROM quotes GROUP BY name)
WHERE total_volume IS NOT NULL ORDER BY rank LIMIT 5
"""


def tickers_with_prefix_count(spark: SparkSession, data_dir: str, prefix: str = "A") -> DataFrame:
    """Distinct tickers starting with ``prefix`` (case-sensitive; '' matches every name)."""
    counted = rel.count_keys_with_prefix(load_quotes(spark, data_dir), "name", prefix, name="tickers")
    return counted.select(F.lit(prefix).alias("prefix"), "tickers")


TICKERS_WITH_PREFIX_COUNT_SQL = """
SELECT 'A' AS prefix, count(DISTINCT name) AS tickers FROM quotes WHERE starts_with(name, 'A')
"""


def best_intraday_gain_days(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Rows of one ticker whose close - open equals its largest gain; ties and repeats kept."""
    q = load_quotes(spark, data_dir)
    mine = q.where((F.col("name") == _ticker(q, ticker)) & F.col("open").isNotNull() & F.col("close").isNotNull())
    return rel.rows_at_max(mine, F.col("close") - F.col("open"), "gain").select("date", "open", "close", "gain")


BEST_INTRADAY_GAIN_DAYS_SQL = f"""
WITH mine AS (
  SELECT date, open, close, close - open AS gain FROM quotes
  WHERE name = {_FIRST} AND open IS NOT NULL AND close IS NOT NULL)
SELECT date, open, close, gain FROM mine WHERE gain = (SELECT max(gain) FROM mine)
"""


def ticker_count_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers per name length 1 to 5, one row per length (0 when none)."""
    return rel.distinct_by_length(load_quotes(spark, data_dir), "name", range(1, 6), name="tickers")


TICKER_COUNT_BY_LENGTH_SQL = """
SELECT CAST(l.n AS INTEGER) AS name_length,
       CAST(count(DISTINCT q.name) AS BIGINT) AS tickers
FROM range(1, 6) AS l(n) LEFT JOIN quotes q ON length(q.name) = l.n
GROUP BY l.n ORDER BY l.n
"""


def ticker_close_correlation(spark: SparkSession, data_dir: str, ticker_a: str | None = None,
                             ticker_b: str | None = None) -> DataFrame:
    """Pearson correlation of two tickers' closes paired by date (one row per name and date
    first). Defaults: the first and second tickers in code-point order."""
    q = load_quotes(spark, data_dir)
    a, b = _ticker(q, ticker_a), _second_ticker(q, ticker_b)
    both = (q.where(((F.col("name") == a) | (F.col("name") == b)) & F.col("close").isNotNull())
            .select("name", "date", "close").dropDuplicates(["name", "date"]))
    # two closes per date at most: pivoting by a conditional max keeps it one aggregation
    paired = (both.groupBy("date")
              .agg(F.max(F.when(F.col("name") == a, F.col("close"))).alias("ca"),
                   F.max(F.when(F.col("name") == b, F.col("close"))).alias("cb")))
    stats = paired.agg(F.count(F.when(F.col("ca").isNotNull() & F.col("cb").isNotNull(), 1)).alias("pairs"),
                       safe_corr(F.col("ca"), F.col("cb")).alias("corr"))
    return stats.select(a.alias("ticker_a"), b.alias("ticker_b"), "pairs", "corr")


TICKER_CLOSE_CORRELATION_SQL = f"""
WITH a AS (SELECT DISTINCT date, close FROM quotes WHERE name = {_FIRST} AND close IS NOT NULL),
     b AS (SELECT DISTINCT date, close FROM quotes WHERE name = {_SECOND} AND close IS NOT NULL),
     p AS (SELECT a.close AS ca, b.close AS cb FROM a JOIN b USING (date))
SELECT {_FIRST} AS ticker_a, {_SECOND} AS ticker_b, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(ca) > 0 AND var_pop(cb) > 0 THEN corr(ca, cb) END AS corr
FROM p
"""


def quote_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance, covariance and correlation of the open and close prices over complete pairs.

    The classic describe / covariance / correlation profile of two price columns.
    """
    return covariance_stats(load_quotes(spark, data_dir), "open", "close")


QUOTE_PRICE_STATISTICS_SQL = """
SELECT count(*) FILTER (WHERE open IS NOT NULL AND close IS NOT NULL) AS pairs,
       var_samp(open) FILTER (WHERE close IS NOT NULL) AS var_open,
       var_samp(close) FILTER (WHERE open IS NOT NULL) AS var_close,
       covar_samp(open, close) AS cov_open_close,
       CASE WHEN regr_count(close, open) >= 2 AND regr_sxx(close, open) > 0 AND regr_syy(close, open) > 0
            THEN regr_sxy(close, open) / sqrt(regr_sxx(close, open) * regr_syy(close, open)) END AS corr_open_close
FROM quotes
"""


def _as_json(df: DataFrame) -> DataFrame:
    return df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("answer"))


def stock_market_report(spark: SparkSession, data_dir: str, ticker: str | None = None,
                        prefix: str = "A") -> DataFrame:
    """All fifteen questions in one run, one row per question with its answer as JSON text.

    The questions share passes over the quotes instead of scanning once per question:
    one global aggregation answers the counts, shares and one-ticker summaries; one
    aggregation per ticker (a single shuffle, reused by every answer built on it) answers
    volatility, traded volume, prefixes and name lengths; one aggregation per date answers
    the busiest dates. The best-gain days and the two-ticker correlation filter one or two
    tickers, which Parquet row-group statistics can skip to.
    """
    q = load_quotes(spark, data_dir)
    t = _ticker(q, ticker)
    mine = F.col("name") == t
    high, vol = F.when(mine, F.col("high")), F.when(mine, F.col("volume"))
    both_oc = F.col("open").isNotNull() & F.col("close").isNotNull()
    both_ch = F.col("close").isNotNull() & F.col("high").isNotNull()
    overall = q.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(mine).alias("ticker_rows"),
        (F.avg(F.when(both_oc, (F.col("close") > F.col("open")).cast("int"))) * 100.0).alias("up_pct"),
        (F.avg(F.when(both_ch, (F.col("close") == F.col("high")).cast("int"))) * 100.0).alias("at_high_pct"),
        F.count(high).alias("n_high"), F.avg(high).alias("mean_high"), F.stddev_samp(high).alias("stddev_high"),
        F.min(high).cast("double").alias("min_high"), F.max(high).cast("double").alias("max_high"),
        F.count(vol).alias("n_volume"), F.avg(vol).alias("mean_volume"), F.stddev_samp(vol).alias("stddev_volume"),
        F.min(vol).alias("min_volume"), F.max(vol).alias("max_volume"))
    per_name = q.groupBy("name").agg(F.stddev_samp("close").alias("stddev_close"),
                                     F.sum("volume").alias("total_volume"))
    named = per_name.where(F.col("name").isNotNull())
    traded = per_name.where(F.col("total_volume").isNotNull())
    per_date = (q.groupBy("date").agg(F.sum("volume").alias("total_volume"))
                .where(F.col("total_volume").isNotNull()))
    lengths = q.sparkSession.createDataFrame([(n,) for n in range(1, 6)], "name_length int")
    by_length = (lengths.join(named.groupBy(F.length("name").alias("name_length"))
                              .agg(F.count(F.lit(1)).alias("tickers")), "name_length", "left")
                 .select("name_length", F.coalesce("tickers", F.lit(0)).cast("bigint").alias("tickers")))
    answers = [
        (1, "rows", overall.select("rows")),
        (2, "rows of one ticker", overall.select(t.alias("name"), F.col("ticker_rows").alias("rows"))),
        (3, "companies", named.agg(F.count(F.lit(1)).alias("companies"))),
        (4, "share of days closing up", overall.select("up_pct")),
        (5, "highest price of one ticker", overall.select(F.col("n_high").alias("n"), "mean_high", "stddev_high",
                                                           "min_high", "max_high")),
        (6, "most volatile tickers", rel.with_rank(
            per_name, [F.col("stddev_close").desc_nulls_last(), F.col("name").asc()], 5)
            .select("rank", "name", "stddev_close")),
        (7, "busiest trade dates", rel.with_rank(per_date, [F.col("total_volume").desc(), F.col("date").asc()], 5)
            .select("rank", "date", "total_volume")),
        (8, "most traded tickers", rel.with_rank(traded, [F.col("total_volume").desc(), F.col("name").asc()], 5)
            .select("rank", "name", "total_volume")),
        (9, "tickers with prefix", named.where(F.col("name").startswith(F.lit(prefix)))
            .agg(F.count(F.lit(1)).alias("tickers")).select(F.lit(prefix).alias("prefix"), "tickers")),
        (10, "share of days closing at the high", overall.select("at_high_pct")),
        (11, "best intraday gain days", best_intraday_gain_days(spark, data_dir, ticker)),
        (12, "volume of one ticker", overall.select(F.col("n_volume").alias("n"), "mean_volume", "stddev_volume",
                                                    "min_volume", "max_volume")),
        (13, "tickers by name length", by_length),
        (14, "least traded tickers", rel.with_rank(traded, [F.col("total_volume").asc(), F.col("name").asc()], 5)
            .select("rank", "name", "total_volume")),
        (15, "correlation of two tickers", ticker_close_correlation(spark, data_dir, ticker)),
    ]
    frames = [_as_json(df).select(F.lit(i).alias("question"), F.lit(topic).alias("topic"), "answer")
              for i, topic, df in answers]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Fields of a daily bar file, in order.
BAR_SCHEMA = "date date, open double, high double, low double, close double, volume bigint, name string"


def load_bar_files(spark: SparkSession, source: str, target: str, view: str = "daily_bars") -> DataFrame:
    """Load daily bar files (CSV with a header) with declared types and keep what does not fit.

    Every line becomes one row. A line with a missing or additional field, or with a value that is
    not of its field's type, is ``rejected``: its full text is in ``line`` and its values are NULL.
    The files are parsed once; accepted rows and rejected lines are saved in separate folders of
    ``target``, which must not exist yet, and SQL can query the accepted ones as ``view``.
    """
    lines = (spark.read.schema(f"{BAR_SCHEMA}, line string")
             .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord="line", escape='"', columnPruning=False)
             .csv(source))
    names = [c for c in lines.columns if c != "line"]
    fits = F.col("line").isNull()
    lines.select(*[F.when(fits, F.col(c)).alias(c) for c in names], "line", (~fits).alias("rejected")) \
        .write.partitionBy("rejected").parquet(target)
    loaded = spark.read.schema(f"{BAR_SCHEMA}, rejected boolean, line string").parquet(target)
    loaded.where(~F.col("rejected")).select(names).createOrReplaceTempView(view)
    return loaded.select(*names, "rejected", "line")


def stock_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and worst fall from a peak of each ticker over its full history.

    Copies of a bar count once, and closes that are not finite and above 0 are left out. Once copies
    are merged, a ticker has one row per trading date, so the window per ticker stays small however
    many rows a ticker has. ``volatility`` is the deviation of the returns from date to date. The fall
    at a date is measured from the highest close up to then; ``trough_date`` is the earliest date of the
    worst fall and ``peak_date`` the latest date at its peak, both NULL where the price never fell.
    """
    usable = load_quotes(spark, data_dir).where((F.col("close") > 0) & (F.col("close") < float("inf")))
    days = usable.groupBy("name", "date").agg(F.max("close").alias("close"))
    ticker = Window.partitionBy("name").orderBy("date")
    so_far = ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = (days.withColumn("return", F.col("close") / F.lag("close").over(ticker) - 1)
             .withColumn("peak", F.max("close").over(so_far))
             .withColumn("peak_date", F.max(F.when(F.col("close") == F.col("peak"), F.col("date"))).over(so_far))
             .withColumn("drawdown", 1 - F.col("close") / F.col("peak"))
             .withColumn("worst", F.max("drawdown").over(Window.partitionBy("name"))))
    trough = F.min(F.when((F.col("worst") > 0) & (F.col("drawdown") >= F.col("worst") - 1e-9), F.struct("date", "peak_date")))
    return falls.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        F.stddev_samp("return").alias("volatility"), F.max("drawdown").alias("max_drawdown"),
        trough["peak_date"].alias("peak_date"), trough["date"].alias("trough_date")).select(
        "name", "days", "first_date", "last_date", "total_return", "volatility", "max_drawdown", "peak_date", "trough_date")


STOCK_PERFORMANCE_REPORT_SQL = """
WITH days AS (SELECT name, date, max(close) AS close FROM quotes WHERE isfinite(close) AND close > 0 GROUP BY name, date),
peaks AS (SELECT *, close / lag(close) OVER (PARTITION BY name ORDER BY date) - 1 AS ret,
                 max(close) OVER (PARTITION BY name ORDER BY date) AS peak FROM days),
falls AS (SELECT *, 1 - close / peak AS fall, max(1 - close / peak) OVER (PARTITION BY name) AS worst FROM peaks),
troughs AS (SELECT name, min(date) AS trough_date FROM falls WHERE worst > 0 AND fall >= worst - 1e-9 GROUP BY name),
tops AS (SELECT name, trough_date, max(date) AS peak_date FROM falls JOIN troughs USING (name)
         WHERE date <= trough_date AND close = peak GROUP BY name, trough_date)
SELECT name, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
       max_by(close, date) / min_by(close, date) - 1 AS total_return, stddev_samp(ret) AS volatility,
       max(fall) AS max_drawdown, any_value(peak_date) AS peak_date, any_value(trough_date) AS trough_date
FROM falls LEFT JOIN tops USING (name) GROUP BY name
"""
