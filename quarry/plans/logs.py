"""Web access logs as a static table: size profile, hosts and heaviest hosts.

One host may send a large share of all lines (a crawler); every aggregation here is a
hash aggregation with map-side partial aggregation, so a hot host is collapsed to one
partial row per task before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.sources.tables import read_table
from quarry.streaming.logs import parse_event_time


def load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_logs")


def log_static_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, and mean, min and max reply size over lines with a size."""
    return rel.global_stats(load_logs(spark, data_dir), "bytes")


LOG_STATIC_SUMMARY_SQL = """
SELECT count(*) AS lines, avg(bytes) AS mean_bytes, min(bytes) AS min_bytes, max(bytes) AS max_bytes
FROM access_logs
"""


def log_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts in code-point order, NULL first."""
    return rel.distinct_values(load_logs(spark, data_dir), "host")


LOG_DISTINCT_HOSTS_SQL = "SELECT DISTINCT host FROM access_logs ORDER BY host NULLS FIRST"


def top_hosts_by_bytes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with the most reply bytes, with their line counts; ties by host."""
    logs = load_logs(spark, data_dir).where(F.col("host").isNotNull())
    per_host = logs.groupBy("host").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
                                        F.count(F.lit(1)).alias("lines"))
    return rel.with_rank(per_host, [F.col("total_bytes").desc(), F.col("host").asc()], k).select(
        "rank", "host", "total_bytes", "lines")


TOP_HOSTS_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, host) AS INTEGER) AS rank, host, total_bytes, lines
FROM (SELECT host, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(*) AS lines
      FROM access_logs WHERE host IS NOT NULL GROUP BY host)
ORDER BY rank LIMIT 10
"""


def access_log_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Lines and reply sizes of the whole log, of every host and of the k heaviest hosts.

    ``section`` says what a row covers: ``total`` (one row), ``host`` (one per distinct host, NULL
    included) or ``heaviest`` (ranked by total bytes, ties by host). Rows come in that order,
    hosts in code-point order with NULL first.
    """
    logs = load_logs(spark, data_dir)
    figures = [F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
               F.avg("bytes").alias("mean_bytes"), F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes")]
    names = ["lines", "total_bytes", "mean_bytes", "min_bytes", "max_bytes"]
    per_host = logs.groupBy("host").agg(*figures)
    heaviest = rel.with_rank(per_host.where(F.col("host").isNotNull()),
                             [F.col("total_bytes").desc(), F.col("host").asc()], k)
    no_rank = F.lit(None).cast("int").alias("rank")
    sections = [logs.agg(*figures).select(F.lit("total").alias("section"), no_rank,
                                          F.lit(None).cast("string").alias("host"), *names),
                per_host.select(F.lit("host").alias("section"), no_rank, "host", *names),
                heaviest.select(F.lit("heaviest").alias("section"), "rank", "host", *names)]
    place = F.array_position(F.array(F.lit("total"), F.lit("host"), F.lit("heaviest")), F.col("section"))
    return (sections[0].unionByName(sections[1]).unionByName(sections[2])
            .orderBy(place, F.col("rank").asc_nulls_first(), F.col("host").asc_nulls_first()))


ACCESS_LOG_REPORT_SQL = """
WITH hosts AS (
  SELECT host, count(*) AS lines, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
         avg(bytes) AS mean_bytes, min(bytes) AS min_bytes, max(bytes) AS max_bytes
  FROM access_logs GROUP BY host),
heaviest AS (
  SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, host) AS INTEGER) AS rank, *
  FROM hosts WHERE host IS NOT NULL QUALIFY rank <= 10)
SELECT 'total' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS host, count(*) AS lines,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, avg(bytes) AS mean_bytes,
       min(bytes) AS min_bytes, max(bytes) AS max_bytes
FROM access_logs
UNION ALL SELECT 'host', NULL, * FROM hosts
UNION ALL SELECT 'heaviest', * FROM heaviest
"""


def log_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Client visits: runs of one host's lines that are at most ``gap_minutes`` apart.

    Lines without a host or a readable time are left out. ``failed`` counts replies of 400 and above;
    ``first_request`` is the smallest request at the first moment of the visit.

    Lines of a host within the same ``gap_minutes`` of the clock always share a visit, so they are summed
    up first, partly before the shuffle. What a host's window then has to order is one row per such
    interval: a crawler that sends a third of all lines has no more of them than any other busy host.
    """
    gap = gap_minutes * 60_000_000
    lines = load_logs(spark, data_dir).select("host", "http_reply", "bytes", "request",
                                              parse_event_time(F.col("timestamp")).alias("time"))
    micros = F.unix_micros("time")
    part = (lines.where(F.col("host").isNotNull() & F.col("time").isNotNull())
            .groupBy("host", (micros - F.pmod(micros, F.lit(gap))).alias("interval"))
            .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("http_reply") >= 400).alias("failed"), F.sum("bytes").alias("bytes"),
                 F.min(F.struct("time", F.col("request").isNull(), "request"))["request"].alias("request")))
    host = Window.partitionBy("host").orderBy("interval")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(host))
    visits = part.withColumn("new", F.coalesce(pause > gap, F.lit(True)).cast("int")).withColumn("visit", F.sum("new").over(host))
    return visits.groupBy("host", "visit").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        F.min_by("request", "interval").alias("first_request")).drop("visit")


LOG_VISITS_SQL = r"""
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   OR regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
                 THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS t
  FROM access_logs),
gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY host ORDER BY t) > INTERVAL 30 MINUTE, true) AS new
  FROM timed WHERE host IS NOT NULL AND t IS NOT NULL),
numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM gaps),
starts AS (SELECT *, min(t) OVER (PARTITION BY host, visit) AS started_at FROM numbered)
SELECT host, started_at, max(t) AS ended_at, count(*) AS requests, count(*) FILTER (WHERE http_reply >= 400) AS failed,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, min(request) FILTER (WHERE t = started_at) AS first_request
FROM starts GROUP BY host, visit, started_at
"""
