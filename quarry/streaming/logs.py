"""Access-log streams: ingest arriving JSON log files into a Parquet landing folder, and the
running aggregates over the raw files and over the landing folder (the second stage).

Stage one is stateless: each file becomes Parquet rows with the parsed event time, the
source file and the processing time; Spark's file sink and the checkpoint make it
exactly-once, so a restart neither loses nor repeats a row. Stage two reads the landing
folder as a new stream. Its aggregations keep state per key in the state store (sized by
``spark.sql.shuffle.partitions`` when the query first starts); on large inputs use the
RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.ops import stream_count, stream_distinct, stream_mean_by, with_lineage, with_watermark
from quarry.streaming.sinks import sink_parquet
from quarry.streaming.sources import stream_json, stream_parquet

# The log reader's declared schema, and the landing folder's.
LOG_SCHEMA = "bytes bigint, host string, http_reply int, request string, timestamp string"
LANDED_SCHEMA = ("timestamp timestamp, bytes bigint, host string, http_reply int, request string, "
                 "input_file_name string, processed_time timestamp")

# Event-time text formats accepted: 'yyyy-MM-dd HH:mm:ss', or ISO 'yyyy-MM-ddTHH:mm:ss' with an
# optional fraction and an optional trailing Z; both are read as UTC.
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def parse_event_time(text: Column) -> Column:
    """Timestamp of ``text`` in one of the accepted forms, as UTC; NULL for anything else.

    The text is given an explicit 'Z' zone before the cast, so the result does not depend on
    the session time zone; ``try_cast`` turns impossible dates into NULL.
    """
    utc = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    ok = text.rlike(_PLAIN) | text.rlike(_ISO)
    return F.when(ok, utc.try_cast("timestamp"))


def log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw log lines from the JSON files under ``source``, declared schema.

    A folder is searched with its subfolders. That takes one listing per folder, where a glob of
    files looks up every file again.
    """
    return stream_json(spark, source, LOG_SCHEMA, files_per_trigger, glob="*.json", recursive=True)


def enrich_logs(raw: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Landing rows: parsed event time, the source file, processing time (with a watermark)."""
    parsed = with_lineage(raw.withColumn("timestamp", parse_event_time(F.col("timestamp"))))
    return with_watermark(parsed.select("timestamp", "bytes", "host", "http_reply", "request",
                                        "input_file_name", "processed_time"), "processed_time", delay)


def ingest_logs(spark: SparkSession, source: str, landing: str, checkpoint: str,
                files_per_trigger: int | None = 1, trigger: str | None = "5 seconds",
                name: str | None = "log_ingest") -> StreamingQuery:
    """Start the ingest stream: arriving JSON files appended to the Parquet ``landing`` folder."""
    return sink_parquet(enrich_logs(log_stream(spark, source, files_per_trigger)), landing, checkpoint,
                        trigger, name)


def landed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1,
                  delay: str = "1 minute") -> DataFrame:
    """The landing folder read as a second stream, with a watermark on processing time."""
    return with_watermark(stream_parquet(spark, landing, LANDED_SCHEMA, files_per_trigger), "processed_time", delay)


def ok_reply_count(logs: DataFrame) -> DataFrame:
    """Running count of HTTP 200 lines, stated in SQL over a temporary view of the stream."""
    logs.createOrReplaceTempView("__access_log_stream")
    return logs.sparkSession.sql(
        "SELECT count_if(http_reply = 200) AS ok_lines FROM __access_log_stream")


def landed_row_count(landed: DataFrame) -> DataFrame:
    """Running total of landed rows."""
    return stream_count(landed, "landed_rows")


def landed_mean_bytes_by_host(landed: DataFrame) -> DataFrame:
    """Running mean reply size per host (NULL host its own group)."""
    return stream_mean_by(landed, ["host"], "bytes", "mean_bytes")


def landed_distinct_requests(landed: DataFrame) -> DataFrame:
    """Each distinct request line once, emitted when first seen (append mode).

    The de-duplication state holds every distinct request seen; it is never evicted
    because a repeat may arrive at any time.
    """
    return stream_distinct(landed, ["request"])


def reply_window_counts(logs: DataFrame, size: str = "10 minutes", slide: str = "5 minutes",
                        lateness: str | None = None) -> DataFrame:
    """Lines per reply code in sliding event-time windows.

    By default late rows are kept whatever their delay, so every window stays in the state
    store. Giving ``lateness`` (for example '6 hours') declares a watermark: windows older
    than that are finalised and evicted, and rows arriving later than it are dropped.
    """
    timed = logs.select(parse_event_time(F.col("timestamp")).alias("event_time"), "http_reply") \
        .where(F.col("event_time").isNotNull())
    if lateness:
        timed = with_watermark(timed, "event_time", lateness)
    return (timed.groupBy(F.window("event_time", size, slide).alias("w"), "http_reply")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "http_reply", "lines"))
